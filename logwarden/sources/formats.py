"""Parsers for the three line formats.

    request   time,event:E,reqUri:U,ip:A,userId:N
    login     time,any,any,ip:A,username:N,status
    rule      rule_id,state,{name#name},duration_s,max_times

Fields are positional; labels are not validated and extra fields are ignored. Each parser keeps
every message and adds the typed columns and a ``fault`` column, which is null for valid lines and
holds an error code otherwise. Parsers never raise on malformed input.
"""

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    format_string,
    get,
    lit,
    raise_error,
    rtrim,
    size,
    split,
    translate,
    when,
)

from logwarden.functions.frames import with_pushdown_barrier
from logwarden.functions.text import (
    split_comma_fields,
    field_value,
    has_value,
    parse_integer,
    is_valid_epoch_ms,
    parse_padded_integer,
    strip_padding,
)

REQUEST_COLUMNS = ("timest", "event", "req_uri", "ip", "user_id")
LOGIN_COLUMNS = ("user_id", "ip", "event_type", "event_time")
RULE_COLUMNS = ("rule_id", "rule_state", "grouping_keys", "duration_s", "max_times")

# Expected labels for fields two to five of a request line.
REQUEST_LABELS = ("event", "reqUri", "ip", "userId")

# Columns to add in successive selects. They are data-independent, so they are cached per format.
_Projections = Sequence[Sequence[Column]]


class UnreadableLineError(ValueError):
    """Raised when a strict (all-or-nothing) load encounters a malformed line."""

    def __init__(self, msg_id: int, reason: str, line: str | None):
        super().__init__(f"message {msg_id} is unreadable ({reason}): {line!r}")
        self.msg_id = msg_id
        self.reason = reason


def parse_requests(messages: DataFrame) -> DataFrame:
    """Add ``timest, event, req_uri, ip, user_id``. Values are trimmed and may be empty."""
    return _apply_projections(messages, _request_projections())


def parse_logins(messages: DataFrame) -> DataFrame:
    """Add ``user_id, ip, event_type, event_time`` without trimming; padded numbers are invalid."""
    return _apply_projections(messages, _login_projections())


def parse_rules(messages: DataFrame) -> DataFrame:
    """Add ``rule_id, rule_state, grouping_keys, duration_s, max_times``, null for malformed lines.

    Trailing empty names in the key list are dropped, so ``{#}`` yields no keys, while ``{}``
    yields a single key with an empty name.
    """
    return _apply_projections(messages, _rule_projections())


def with_fault(parsed_df: DataFrame, error: Column) -> DataFrame:
    """Set ``fault`` to ``error`` on rows that have no validation error yet."""
    return parsed_df.withColumn("fault", coalesce("fault", error))


def filter_readable(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows, dropping the raw line and parser columns."""
    return parsed_df.filter("fault IS NULL").drop("line", "fields", "fault")


def require_readable(parsed_df: DataFrame) -> DataFrame:
    """Return all parsed rows, failing the query at execution time on a malformed line."""
    error_message = format_string("message %d is unreadable (%s)", "msg_id", "fault")
    assertion = when(col("fault").isNull(), True).otherwise(raise_error(error_message))
    return parsed_df.filter(assertion).drop("line", "fields", "fault")


def unreadable(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rejected raw lines, each with its rejection ``reason``."""
    return parsed_df.filter("fault IS NOT NULL").selectExpr(
        *extra_columns, "msg_id", "arrived_at", "line", "fault AS reason"
    )


def project_for_storage(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Select metadata and typed ``columns`` to store, keeping the raw line only for rejects."""
    return parsed_df.selectExpr(
        "msg_id",
        "arrived_at",
        *columns,
        "fault",
        "IF(fault IS NULL, NULL, line) AS line",
    )


def raise_on_unreadable(rejected_df: DataFrame) -> None:
    """Raise for the earliest-arriving line in the output of :func:`unreadable`, if any."""
    first = rejected_df.orderBy("arrived_at", "msg_id").first()
    if first is not None:
        raise UnreadableLineError(first.msg_id, first.reason, first.line)


def _apply_projections(messages: DataFrame, projections: _Projections) -> DataFrame:
    return reduce(lambda df, columns: df.select("*", *columns), projections, messages)


def _split_fields(num_fields: int) -> tuple[Column, list[Column], Column]:
    """Return the ``fields`` column, its first ``num_fields`` items and a missing-field error."""
    line = col("line")
    return (
        explode(array(split_comma_fields(line, num_fields))).alias("fields"),
        [get("fields", position) for position in range(num_fields)],
        when(line.isNull(), "no_line").when(
            size("fields") < num_fields, "too_few_fields"
        ),
    )


@cache
def _request_projections() -> _Projections:
    fields, (time, event, uri, ip, user), error = _split_fields(5)
    numeric_columns = with_pushdown_barrier(
        timest=parse_padded_integer(time, "bigint"),
        user_id=parse_padded_integer(field_value(user), "int"),
    )
    has_all_values = has_value(event) & has_value(uri) & has_value(ip) & has_value(user)
    error = (
        error.when(~is_valid_epoch_ms(col("timest")), "bad_time")
        .when(~has_all_values, "missing_value")
        .when(col("user_id").isNull(), "bad_user_id")
    )
    text_fields = {"event": event, "req_uri": uri, "ip": ip}
    values = [
        strip_padding(field_value(field)).alias(name)
        for name, field in text_fields.items()
    ]
    return [fields], [numeric_columns], [with_pushdown_barrier(fault=error)], values


@cache
def _login_projections() -> _Projections:
    fields, (time, _, _, ip, user, status), error = _split_fields(6)
    numeric_columns = with_pushdown_barrier(
        event_time=parse_integer(time, "bigint"),
        user_id=parse_integer(field_value(user), "bigint"),
    )
    error = (
        error.when(col("user_id").isNull(), "bad_user_id")
        .when(~has_value(ip), "missing_ip")
        .when(~is_valid_epoch_ms(col("event_time")), "bad_time")
    )
    values = [field_value(ip).alias("ip"), status.alias("event_type")]
    return [fields], [numeric_columns], [with_pushdown_barrier(fault=error)], values


@cache
def _rule_projections() -> _Projections:
    fields, (rule_id, state, keys, duration, max_times), error = _split_fields(5)
    key_names = translate(keys, "{}", "")
    trimmed_names = rtrim(key_names, lit("#"))
    empty_keys = when(
        (trimmed_names == "") & (key_names != ""), array().cast("array<string>")
    )
    values = {
        "rule_id": parse_integer(rule_id, "int"),
        "rule_state": state,
        "grouping_keys": empty_keys.otherwise(split(trimmed_names, "#")),
        "duration_s": parse_integer(duration, "bigint"),
        "max_times": parse_integer(max_times, "int"),
    }
    has_invalid_number = (
        values["rule_id"].isNull()
        | values["duration_s"].isNull()
        | values["max_times"].isNull()
    )
    return (
        [fields],
        [with_pushdown_barrier(fault=error.when(has_invalid_number, "bad_number"))],
        [
            when(col("fault").isNull(), value).alias(name)
            for name, value in values.items()
        ],
    )
