"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one row per key so that AQE can split skewed partitions.

    Adaptive query execution (AQE) splits them only if both sides come directly from a shuffle and
    nothing downstream relies on their partitioning. Aggregating by the same keys just before or
    after the join prevents that. Adding the hash of the keys as an extra join key avoids both cases.
    """
    key_hash = xxhash64(*keys)
    key_casts = {key: lookup_df[key].cast(df.schema[key].dataType) for key in keys}
    lookup_df = lookup_df.withColumns(key_casts).withColumn("_spread", key_hash)
    return (
        df.withColumn("_spread", key_hash)
        .join(lookup_df, ["_spread", *keys], how)
        .drop("_spread")
    )
