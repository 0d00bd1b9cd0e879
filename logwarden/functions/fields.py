"""Login field expressions: status checks, lookups by rule field name, and group keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    forall,
    lit,
    substr,
    when,
)

# Maps each field name that a rule can group by to its login column.
LOGIN_FIELDS = {
    "userId": "user_id",
    "ip": "ip",
    "eventType": "event_type",
    "eventTime": "event_time",
}
NUMERIC_FIELDS = ("userId", "eventTime")

# Login statuses, compared exactly.
FAIL = "fail"
SUCCESS = "success"


def has_status(status: str) -> Column:
    """Return whether a login's ``event_type`` is exactly ``status``; false for null."""
    return col("event_type").eqNullSafe(status)


def get_field_as(
    name: Column, data_type: str = "string", fields: Mapping[str, str] = LOGIN_FIELDS
) -> Column:
    """Look up the field given by ``name`` in each row and cast it to ``data_type``.

    Returns null if the name is unknown or the cast fails.
    """
    return coalesce(
        *[
            when(name == field_name, col(column).try_cast(data_type))
            for field_name, column in fields.items()
        ]
    )


def all_fields_known(names: Column, fields: Mapping[str, str] = LOGIN_FIELDS) -> Column:
    """Return whether the ``names`` array is non-null and contains only known field names."""
    return coalesce(forall(names, lambda name: name.isin(*fields)), lit(False))


def group_key(names: Sequence[str], fields: Mapping[str, str] = LOGIN_FIELDS) -> Column:
    """Build a group key such as ``{userId=7;ip=10.0.0.1}``; null if any key field is null."""
    parts = [lit("{")]
    for index, name in enumerate(names):
        parts += [
            lit(f"{';' if index else ''}{name}="),
            col(fields[name]).cast("string"),
        ]
    return concat(*parts, lit("}"))


def dynamic_group_key(
    names: Column, fields: Mapping[str, str] = LOGIN_FIELDS
) -> Column:
    """Build a key like :func:`group_key` from a per-row array of field names."""

    def append_field(key: Column, name: Column) -> Column:
        return concat(key, lit(";"), name, lit("="), get_field_as(name, fields=fields))

    def wrap_in_braces(key: Column) -> Column:
        return concat(lit("{"), substr(key, lit(2)), lit("}"))

    return aggregate(names, lit(""), append_field, wrap_in_braces)
