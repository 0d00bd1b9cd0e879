"""Rule tuning: candidate alert counts, rule overlap and evaluation against analyst labels.

In these jobs, a run of failed logins alerts once if, at its own deadline, it is still open and
exceeds the failure threshold.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from logwarden.functions.frames import (
    literal_array,
    literal_rows,
    explode_alternatives,
    union_by_name,
)
from logwarden.functions.times import SECOND
from logwarden.operators.deadlines import own_deadline_alerts
from logwarden.operators.joins import skew_join
from logwarden.operators.labels import get_ip_labels
from logwarden.operators.runs import FailRuns, open_at
from logwarden.plans.rule_alerts import runs_under_current_rules
from logwarden.plans.rule_log import active_rules
from logwarden.schemas import ROW_IDENTITY
from logwarden.scratch import materialize
from logwarden.sources.tables import Source, read_history, read_table

# Candidate rule grid: key names mapped to login columns, durations and failure thresholds.
CANDIDATE_KEYS = {"userId": ("user_id",), "ip": ("ip",), "userId#ip": ("user_id", "ip")}
DURATIONS_S = (10, 30, 60, 300)
MAX_TIMES = (1, 2, 5, 10)

_THRESHOLD_COLUMNS = ("duration_s", "max_times")


def rule_threshold_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Count alerts and alerted groups for a grid of 48 candidate rules.

    Runs depend only on the grouping keys, so they are computed once per key and evaluated against
    all 16 threshold combinations.
    """
    fields = ("user_id", "ip")
    projections = [
        {
            "key_names": lit(key_names),
            "complete": expr(
                " AND ".join(f"{column} IS NOT NULL" for column in key_cols)
            ),
            **{
                column: col(column) if column in key_cols else lit(None)
                for column in fields
            },
        }
        for key_names, key_cols in CANDIDATE_KEYS.items()
    ]
    keyed = (
        read_history(spark, source, "logins", "event_time")
        .select(
            *ROW_IDENTITY,
            "event_time",
            "event_type",
            explode_alternatives(*projections),
        )
        .filter("complete")
    )
    all_keys = literal_rows(
        spark, [{"key_names": n} for n in CANDIDATE_KEYS], "key_names string"
    )
    return (
        union_by_name(
            _candidate_alerts(keyed, ["key_names", *fields]),
            _explode_candidates(all_keys),
        )
        .groupBy("key_names", *_THRESHOLD_COLUMNS)
        .agg(
            zeroifnull(F.sum("alerts")).alias("n_alerts"),
            count("alerts").alias("n_groups"),
        )
    )


def rule_tuning(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate 16 per-IP candidate rules against analyst labels and flag the best by F1 score."""
    reviews = read_table(spark, source, "ip_reviews")
    labels = materialize(get_ip_labels(reviews).select("ip", "label"))
    logins = read_history(spark, source, "logins", "ip", "event_time")
    alerted_ips = _candidate_alerts(skew_join(logins, labels, ["ip"]), ["ip", "label"])
    attacker_counts = _explode_candidates(
        labels.selectExpr("count_if(label = 1) AS attackers")
    )
    f1 = expr(
        "coalesce(try_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg), 0)"
    )
    ranking_key = struct("f1", *[-col(column) for column in _THRESHOLD_COLUMNS])
    return (
        union_by_name(alerted_ips, attacker_counts)
        .groupBy(*_THRESHOLD_COLUMNS)
        .agg(
            expr("count_if(label = 1) AS true_pos"),
            expr("count_if(label = 0) AS false_pos"),
            expr("max(attackers) - count_if(label = 1) AS false_neg"),
        )
        .withColumn("f1", f1)
        .agg(
            collect_list(struct("*")).alias("candidates"),
            F.max(ranking_key).alias("best"),
        )
        .select(inline("candidates"), "best")
        .withColumn("is_best", ranking_key == col("best"))
        .drop("best")
    )


def rule_redundancy(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the overlap in alerted users for each pair of active rules, to find redundant rules.

    Runs depend only on the grouping keys, so they are computed once for all rules that share them.
    Users are first counted per set of triggered rules, so only those few sets explode into pairs.
    """
    rules = active_rules(spark, source)
    rule_set = sort_array(collect_set("rule_id")).alias("rules")
    users_per_rule_set = (
        own_deadline_alerts(
            runs_under_current_rules(spark, source, merged=True), merged_from=rules
        )
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(rule_set)
        .groupBy("rules")
        .agg(count("*").alias("users"))
    )
    # Add the set of all rules with a zero count so that pairs with no shared users are included.
    all_rules = rules.agg(rule_set, lit(0).alias("users"))
    pair_counts = materialize(
        union_by_name(users_per_rule_set, all_rules)
        .withColumn("rule_a", explode("rules"))
        .withColumn("rule_b", explode("rules"))
        .filter("rule_a <= rule_b")
        .groupBy("rule_a", "rule_b")
        .agg(F.sum("users").alias("users_both"))
    )
    pairs = pair_counts.filter("rule_a < rule_b")
    self_pairs = pair_counts.filter("rule_a = rule_b")
    for side in ("a", "b"):
        rule_totals = self_pairs.selectExpr(
            f"rule_{side}", f"users_both AS users_{side}"
        )
        pairs = pairs.join(rule_totals, f"rule_{side}")
    return pairs.selectExpr(
        "rule_a",
        "rule_b",
        "users_a",
        "users_b",
        "users_both",
        "try_divide(users_both, users_a + users_b - users_both) AS overlap",
    )


def _explode_candidates(df: DataFrame) -> DataFrame:
    grid = [
        dict(zip(_THRESHOLD_COLUMNS, values))
        for values in product(DURATIONS_S, MAX_TIMES)
    ]
    candidates = literal_array(grid, "struct<duration_s bigint, max_times int>")
    return df.select("*", inline(candidates))


def _candidate_alerts(logins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``alerts`` per group and candidate rule, omitting combinations with no alerts."""
    deadlines = [
        f"run.first_fail_time + {duration * SECOND}" for duration in DURATIONS_S
    ]
    may_alert = (col("fails") > min(MAX_TIMES)) & reduce(or_, map(open_at, deadlines))
    return (
        _explode_candidates(FailRuns.of(logins, keys).marked(may_alert))
        .filter(open_at(f"run.first_fail_time + duration_s * {SECOND}"))
        .filter("fails > max_times")
        .groupBy(*keys, *_THRESHOLD_COLUMNS)
        .agg(count("*").alias("alerts"))
    )
