"""Build rule versions from the rule change log, and key logins by the rules that apply to them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    broadcast,
    coalesce,
    col,
    elt,
    explode,
    expr,
    lead,
    lit,
    pmod,
    sequence,
    when,
)

from logwarden import settings
from logwarden.functions.fields import (
    FAIL,
    all_fields_known,
    group_key,
    dynamic_group_key,
)
from logwarden.functions.frames import (
    with_pushdown_barrier,
    literal_array,
    explode_alternatives,
)
from logwarden.scratch import materialize_with_metrics

# Rule change actions. Add and update both upsert the rule.
UPSERT_STATES = ("add", "update")
DELETE_STATE = "delete"

MAX_DURATION_S = 10**9

RULE_KEYS = ("rule_id", "group_key")

_RULE_PARAM_COLUMNS = ("rule_id", "version_id", "duration_s", "max_times")
_PERIOD_BUCKETS = 64


def is_delete() -> Column:
    """Return whether a change deletes its rule."""
    return col("rule_state") == DELETE_STATE


def change_rejection_reason() -> Column:
    """Return why a change is rejected, or null if it is valid. A delete requires only a rule id."""
    is_known_state = coalesce(
        col("rule_state").isin(*UPSERT_STATES, DELETE_STATE), lit(False)
    )
    is_valid_duration = coalesce(
        col("duration_s").between(0, MAX_DURATION_S), lit(False)
    )
    return (
        when(col("rule_id").isNull(), "no_rule_id")
        .when(~is_known_state, "unknown_state")
        .when(is_delete(), lit(None))
        .when(~all_fields_known(col("grouping_keys")), "unknown_key")
        .when(~is_valid_duration, "bad_duration")
        .when(col("max_times").isNull(), "no_max_times")
    )


def rule_changes_window() -> WindowSpec:
    """Return a window over each rule's changes in arrival order.

    Rules are edited by hand, so the partitions are small.
    """
    return Window.partitionBy("rule_id").orderBy("arrived_at", "msg_id")


def build_rule_versions(changes: DataFrame) -> DataFrame:
    """Return one version per valid add or update, effective over ``[valid_from, valid_to)``.

    ``valid_to`` is null for current versions. Replayed changes are deduplicated.
    """
    valid_df = changes.filter(change_rejection_reason().isNull()).withColumns(
        {
            "next_id": lead("msg_id").over(rule_changes_window()),
            "valid_to": lead("arrived_at").over(rule_changes_window()),
        }
    )
    return valid_df.filter(
        ~is_delete() & expr("msg_id IS DISTINCT FROM next_id")
    ).selectExpr(
        "msg_id AS version_id",
        "rule_id",
        "grouping_keys",
        "duration_s",
        "max_times",
        "arrived_at AS valid_from",
        "valid_to",
    )


def get_current_rules(changes: DataFrame) -> DataFrame:
    """Return the rule versions in effect after all changes are applied."""
    return (
        build_rule_versions(changes)
        .filter("valid_to IS NULL")
        .drop("valid_from", "valid_to")
    )


def merge_rules_by_keys(rules: DataFrame) -> DataFrame:
    """Merge rules with the same ``grouping_keys``, since they produce the same groups and runs.

    A merged rule has the minimum ``rule_id`` and ``max_times``, the maximum ``duration_s``, and the
    minimum duration as ``shortest_s``.
    """
    keys_window = Window.partitionBy("grouping_keys")
    merged_cols = {
        "_merged_id": F.min("rule_id").over(keys_window),
        "shortest_s": F.min("duration_s").over(keys_window),
        "duration_s": F.max("duration_s").over(keys_window),
        "max_times": F.min("max_times").over(keys_window),
    }
    return (
        rules.withColumns(merged_cols).filter("rule_id = _merged_id").drop("_merged_id")
    )


def unmerged(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Expand rows keyed by a merged rule to one row per original rule, with its id and parameters.

    See :func:`merge_rules_by_keys`.
    """
    merged_id = (
        F.min("rule_id").over(Window.partitionBy("grouping_keys")).alias("_merged_id")
    )
    rule_mapping, metrics = materialize_with_metrics(
        rules.select(merged_id, "rule_id", "duration_s", "max_times"),
        count=F.count("*"),
    )
    df = df.withColumnRenamed("rule_id", "_merged_id")
    return _join_rules(df, rule_mapping, ["_merged_id"], metrics["count"]).drop(
        "_merged_id", "_lane"
    )


def fan_out(
    logins: DataFrame, rules: DataFrame, *, for_runs: bool = False
) -> DataFrame:
    """Return one row per login and rule, with the ``group_key`` and the rule's parameters.

    A login is skipped for a rule if any of that rule's key fields is null. Small rule sets are
    inlined into the plan as literals, so the fan-out happens during the scan without a join.

    With ``for_runs``, groups keyed by a status other than ``fail`` are excluded.
    """

    def nullify_unused_key(key_expr: Column, key_names: Column) -> Column:
        may_fail = ~array_contains(key_names, "eventType") | key_expr.contains(
            f"eventType={FAIL}"
        )
        return when(may_fail, key_expr) if for_runs else key_expr

    inline_limit = settings.MAX_INLINE_RULES.of(logins.sparkSession)
    rule_rows = rules.orderBy("rule_id").take(inline_limit + 1)
    param_cols = [
        name for name in (*_RULE_PARAM_COLUMNS, "shortest_s") if name in rules.columns
    ]
    if not 0 < len(rule_rows) <= inline_limit:
        joined_df = _join_rules(logins, rules, [], rules.count())
        key_names = col("grouping_keys")
        return _with_group_key(
            joined_df,
            logins,
            nullify_unused_key(dynamic_group_key(key_names), key_names),
            param_cols,
        )
    dtypes = dict(rules.dtypes)
    rule_projections = [
        {
            "group_key": nullify_unused_key(
                group_key(rule.grouping_keys),
                literal_array(rule.grouping_keys, "string"),
            ),
            **{
                param: expr(f"CAST({rule[param]} AS {dtypes[param]})")
                for param in param_cols
            },
        }
        for rule in rule_rows
    ]
    return logins.select("*", explode_alternatives(*rule_projections)).filter(
        "group_key IS NOT NULL"
    )


def fan_out_as_of_arrival(logins: DataFrame, versions: DataFrame) -> DataFrame:
    """Like :func:`fan_out`, but use the rule versions in effect when each login arrived.

    ``versions`` comes from :func:`build_rule_versions`. The time range of the rule changes is
    bucketed, and each login is joined only to the versions that overlap its bucket. The versions
    are materialized because the result may be read several times.
    """
    inline_limit = settings.MAX_INLINE_RULES.of(logins.sparkSession)
    versions, metrics = materialize_with_metrics(
        versions,
        count=F.count("*"),
        first=expr("coalesce(unix_micros(min(valid_from)), 0)"),
        last=expr("coalesce(unix_micros(max(coalesce(valid_to, valid_from))), 0)"),
        key_lists=expr(
            f"slice(sort_array(collect_set(grouping_keys)), 1, {inline_limit + 1})"
        ),
    )
    count = metrics["count"]
    first_us = metrics["first"]
    last_us = metrics["last"]
    key_lists = metrics["key_lists"]
    bucket_width = (last_us - first_us) // _PERIOD_BUCKETS + 1

    def to_bucket(time_col: str) -> Column:
        return expr(
            f"(least(unix_micros({time_col}), {last_us}L) - {first_us}L) DIV {bucket_width}"
        )

    bucketed_versions = versions.withColumn(
        "_bucket", explode(sequence(to_bucket("valid_from"), to_bucket("valid_to")))
    )
    if 0 < len(key_lists) <= inline_limit:
        # The key lists are known, so compile one expression per list and select it by index per row.
        key_lists_lit = lit(key_lists).cast("array<array<string>>")
        bucketed_versions = bucketed_versions.withColumn(
            "_list", array_position(key_lists_lit, col("grouping_keys"))
        )
        key_expr = elt(col("_list").cast("int"), *map(group_key, key_lists))
    else:
        key_expr = dynamic_group_key(col("grouping_keys"))
    bucketed_logins = logins.withColumn("_bucket", to_bucket("arrived_at"))
    joined_df = _join_rules(
        bucketed_logins, bucketed_versions, ["_bucket"], count * _PERIOD_BUCKETS
    ).filter("valid_from <= arrived_at AND (valid_to IS NULL OR arrived_at < valid_to)")
    return _with_group_key(joined_df, logins, key_expr, _RULE_PARAM_COLUMNS)


def _join_rules(
    logins: DataFrame, rules: DataFrame, join_keys: list[str], max_rule_rows: int
) -> DataFrame:
    """Join to at most ``max_rule_rows`` rule rows, whose key cardinality is too low to shuffle on.

    Small rule sets are broadcast. Otherwise the logins are salted (``_lane``) and the rules are
    replicated for every salt value.
    """
    spark = logins.sparkSession
    if join_keys and max_rule_rows <= settings.MAX_BROADCAST_RULES.of(spark):
        return logins.join(broadcast(rules), join_keys)
    num_salts = max(2, settings.SHUFFLE_PARTITIONS.of(spark))
    salted_rules = rules.withColumn(
        "_lane", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    if max_rule_rows * num_salts <= settings.MAX_BROADCAST_RULES.of(spark):
        salted_rules = broadcast(salted_rules)
    salt = pmod(F.hash("msg_id"), lit(num_salts))
    return logins.withColumn("_lane", salt).join(salted_rules, ["_lane", *join_keys])


def _with_group_key(
    joined_df: DataFrame, logins: DataFrame, key_expr: Column, param_cols: Sequence[str]
) -> DataFrame:
    keyed_df = joined_df.select(
        *logins.columns, with_pushdown_barrier(group_key=key_expr), *param_cols
    )
    return keyed_df.filter("group_key IS NOT NULL")
