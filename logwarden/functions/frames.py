"""Small DataFrame helpers shared by all modules."""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, struct
from pyspark.sql.types import StructType


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as an empty relation."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema.simpleString()
    return spark.sql(f"SELECT inline(CAST(NULL AS array<{row_type}>)) LIMIT 0")


def literal_array(items: Sequence, element_type: str) -> Column:
    """Build an array literal, sent to Spark in a single call. Pass structs as dictionaries."""
    return from_json(lit(json.dumps(list(items))), f"array<{element_type}>")


def literal_rows(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal records, such as a parameter grid."""
    rows = inline(literal_array(records, f"struct<{schema}>"))
    return spark.range(1, numPartitions=1).select(rows)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_alternatives(*projections: dict[str, Column]) -> Column:
    """Build a generator that explodes each row into one row per projection, in a single pass.

    All projections must have the same column names in the same order.
    """
    structs = [
        struct(*[column.alias(name) for name, column in columns.items()])
        for columns in projections
    ]
    return inline(array(*structs))


def with_pushdown_barrier(**columns: Column) -> Column:
    """Block predicate pushdown so that ``columns`` are evaluated only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    split a line again for every predicate. A filter cannot be pushed below a generator.
    """
    return explode_alternatives(columns)
