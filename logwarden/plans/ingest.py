"""Ingestion of raw log lines into typed tables, with quarantine and data quality reports."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    length,
    lit,
    size,
    substring_index,
    when,
)

from logwarden.functions.text import field_label, strip_padding
from logwarden.functions.times import HOUR, arrival_ms, floor_to, utc_date
from logwarden.scratch import materialize, resolve_output_folder, save
from logwarden.sinks.day_table import upsert_into_days
from logwarden.sources.formats import (
    REQUEST_LABELS,
    UnreadableLineError,
    parse_logins,
    parse_requests,
    filter_readable,
    raise_on_unreadable,
    project_for_storage,
    require_readable,
    unreadable,
)
from logwarden.sources.tables import Source, read_table

log = logging.getLogger(__name__)


def quarantine_and_select(
    parsed: DataFrame, folder: str, condition: Column, *columns: str
) -> DataFrame:
    """Quarantine malformed lines and return ``columns`` of the valid rows matching ``condition``.

    The rows are materialized so that parsing runs only once.
    """
    lines = materialize(
        project_for_storage(
            parsed.filter(condition | col("fault").isNotNull()), *columns
        )
    )
    save(unreadable(lines), f"{folder}/quarantine")
    return filter_readable(lines)


def rejected_requests(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write malformed request lines to ``quarantine`` with their rejection reasons."""
    rejected = unreadable(parse_requests(read_table(spark, source, "req_log")))
    stored = save(rejected, f"{resolve_output_folder(spark, output)}/quarantine")
    return stored.select("msg_id", "line", "reason")


def login_log_strict_check(
    spark: SparkSession, source: Source, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert into ``logins`` only if every line parses, and write malformed lines to ``offenders``.

    A rejected load logs an error identifying the first malformed line in arrival order, which is
    flagged with ``stops_load``. With ``strict``, the :class:`UnreadableLineError` is raised instead.
    """
    folder = resolve_output_folder(spark, output)
    parsed = parse_logins(read_table(spark, source, "login_log"))
    malformed = save(unreadable(parsed), f"{folder}/offenders")
    stops_load = lit(False)
    try:
        raise_on_unreadable(malformed)
    except UnreadableLineError as error:
        if strict:
            raise
        log.error("login load refused: %s", error)
        stops_load = col("msg_id") == error.msg_id
    else:
        logins = require_readable(parsed).withColumn(
            "event_day", utc_date("event_time")
        )
        upsert_into_days(logins, f"{folder}/logins", "msg_id")
    return malformed.select("msg_id", "reason", stops_load.alias("stops_load"))


def request_format_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the request lines that parsing rejects or silently alters, per arrival hour."""
    fields = [get("fields", position) for position in range(1, len(REQUEST_LABELS) + 1)]
    has_wrong_label = lit(False)
    for field, label in zip(fields, REQUEST_LABELS):
        has_wrong_label |= ~field.startswith(f"{label}:") & (
            strip_padding(field_label(field)) != label
        )
    _, uri, ip, _ = fields
    checks = {
        "n_wrong_label": has_wrong_label,
        "n_uri_cut": substring_index(uri, ":", 2) != uri,
        "n_ip_cut": substring_index(ip, ":", 2) != ip,
        "n_extra_fields": size("fields") > len(fields) + 1,
    }
    is_readable = col("fault").isNull()
    return (
        parse_requests(read_table(spark, source, "req_log"))
        .groupBy(floor_to(arrival_ms(), HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_lines"),
            count("fault").alias("n_unreadable"),
            *[
                count_if(is_readable & has_issue).alias(name)
                for name, has_issue in checks.items()
            ],
        )
    )


def request_files_load(spark: SparkSession, source: Source) -> DataFrame:
    """Compute line counts, page counts and time ranges per ``arrival_day`` request log partition.

    For an unpartitioned topic, the day is derived from the arrival time so that files and topic
    can be reconciled.
    """
    messages = read_table(spark, source, "req_log")
    day = (
        col("arrival_day")
        if "arrival_day" in messages.columns
        else utc_date(arrival_ms())
    )
    is_readable = col("fault").isNull()
    event_time = when(is_readable, col("timest"))
    return (
        parse_requests(messages)
        .groupBy(day.cast("date").alias("arrival_day"))
        .agg(
            count("*").alias("n_lines"),
            F.sum(length("line")).alias("n_chars"),
            count(event_time).alias("n_readable"),
            count_distinct(when(is_readable, col("req_uri"))).alias("n_pages"),
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
        )
    )
