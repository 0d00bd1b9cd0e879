"""Rule log jobs: change validation, rule version history and login grouping reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    last,
    lit,
    struct,
    when,
    zeroifnull,
)

from logwarden.functions.fields import (
    FAIL,
    LOGIN_FIELDS,
    NUMERIC_FIELDS,
    get_field_as,
    has_status,
)
from logwarden.operators.rules import (
    change_rejection_reason,
    rule_changes_window,
    fan_out,
    fan_out_as_of_arrival,
    get_current_rules,
    is_delete,
    build_rule_versions,
)
from logwarden.scratch import materialize, resolve_output_folder, save
from logwarden.sources.formats import RULE_COLUMNS, parse_rules
from logwarden.sources.tables import Source, read_table


def rule_log_validate(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Classify each rule line by its effect on the rule set, to detect invalid or no-op changes.

    Writes valid changes to ``rule_changes`` and rejected lines to ``quarantine``.
    """
    reason = col("fault")
    is_valid = col("fault").isNull()
    preceding = rule_changes_window().rowsBetween(Window.unboundedPreceding, -1)
    rule_exists = last(when(is_valid, ~is_delete()), ignorenulls=True).over(preceding)
    effect = (
        when(~is_valid, reason)
        .when(is_delete(), when(rule_exists, "removed").otherwise("no_such_rule"))
        .otherwise(when(rule_exists, "replaced").otherwise("inserted"))
    )
    df = materialize(
        parse_rules(read_table(spark, source, "login_rule"))
        .withColumn(
            "fault", when(is_valid, change_rejection_reason()).otherwise("unreadable")
        )
        .withColumn("effect", effect)
    )
    folder = resolve_output_folder(spark, output)
    save(
        df.filter(is_valid).select("msg_id", "arrived_at", *RULE_COLUMNS),
        f"{folder}/rule_changes",
    )
    rejected = df.filter(~is_valid).select("msg_id", "arrived_at", "line", "effect")
    save(rejected, f"{folder}/quarantine")
    return df.select("msg_id", *RULE_COLUMNS, "effect")


def active_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Return the currently active rules from the rule change log."""
    rules = get_current_rules(read_table(spark, source, "rule_changes"))
    return rules.select(
        "rule_id", "version_id", "grouping_keys", "duration_s", "max_times"
    )


def rule_versions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write every version of every rule, with its validity period, to ``rule_versions``."""
    versions = build_rule_versions(read_table(spark, source, "rule_changes"))
    return save(versions, f"{resolve_output_folder(spark, output)}/rule_versions")


def rule_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Fan out each stored login to one row per active rule, keyed by the rule's grouping keys."""
    keyed_logins = fan_out(
        read_table(spark, source, "logins"), active_rules(spark, source)
    )
    return keyed_logins.select(
        "msg_id", "rule_id", "group_key", "event_type", "event_time"
    )


def rule_version_load(spark: SparkSession, source: Source) -> DataFrame:
    """Report login and group counts per rule version, to find unused or skewed rules."""
    versions = build_rule_versions(read_table(spark, source, "rule_changes"))
    group_counts = (
        fan_out_as_of_arrival(read_table(spark, source, "logins"), versions)
        .groupBy("version_id", "group_key")
        .agg(count("*").alias("logins"), count_if(has_status(FAIL)).alias("fails"))
    )
    stats = group_counts.groupBy("version_id").agg(
        F.sum("logins").alias("n_logins"),
        F.sum("fails").alias("n_fails"),
        count("*").alias("n_groups"),
        F.min(struct(-col("logins"), "group_key"))["group_key"].alias("top_group_key"),
        F.max("logins").alias("top_group_logins"),
    )
    return (
        versions.select("version_id", "rule_id")
        .join(stats, "version_id", "left")
        .fillna(0)
    )


def rule_key_field_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the login values of every field that a rule change uses as a grouping key."""
    name = col("field_name")
    decimal_type = "decimal(19,0)"
    keys = (
        read_table(spark, source, "rule_changes")
        .select(explode("grouping_keys").alias("field_name"))
        .filter(name.isNotNull())
        .distinct()
    )
    number = get_field_as(
        name, "bigint", {field: LOGIN_FIELDS[field] for field in NUMERIC_FIELDS}
    )
    profiles = (
        read_table(spark, source, "logins")
        .withColumn("field_name", explode(lit(list(LOGIN_FIELDS))))
        .select(name, get_field_as(name).alias("text"), number.alias("number"))
        .groupBy(name, "text", "number")
        .count()
        .filter("text IS NOT NULL")
        .groupBy(name)
        .agg(
            F.sum("count").alias("n_values"),
            count("*").alias("n_distinct"),
            F.min(struct(-col("count"), "text"))["text"].alias("top_value"),
            F.max("count").alias("top_count"),
            F.min("number").cast("decimal(38,0)").alias("min_number"),
            F.max("number").cast("decimal(38,0)").alias("max_number"),
            expr(
                f"double(sum(CAST(number AS {decimal_type}) * count)) / sum(count) AS mean_number"
            ),
        )
    )
    known = name.isin(*LOGIN_FIELDS)
    counts = {
        column: when(known, zeroifnull(column)) for column in ("n_values", "n_distinct")
    }
    return (
        keys.withColumn("known", known)
        .join(profiles, "field_name", "left")
        .withColumns(counts)
    )
