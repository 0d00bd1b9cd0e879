"""Attack detection beyond consecutive failures: account takeovers, spraying and campaigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, expr, lit

from logwarden.functions.fields import FAIL, SUCCESS, has_status
from logwarden.functions.frames import explode_alternatives
from logwarden.functions.times import MINUTE
from logwarden.operators.graphs import connected_components, find_nearest_sources
from logwarden.operators.intervals import with_subsequent_request_stats
from logwarden.operators.joins import skew_join
from logwarden.operators.labels import get_ip_labels
from logwarden.operators.sequences import guessed_passwords
from logwarden.operators.windows import Windows
from logwarden.scratch import materialize
from logwarden.sources.tables import (
    Source,
    read_failed_logins,
    read_history,
    read_table,
    read_user_logins,
)

TAKEOVER_SPAN = 10 * MINUTE

# A spread attack has at least MIN_SPREAD accounts per address, or vice versa, in one window.
SPREAD_WINDOWS = Windows(size=10 * MINUTE, slide=5 * MINUTE)
MIN_SPREAD = 4


def takeover_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize a user's requests in the ten minutes after a success that followed three failures.

    Only requests from the same address as the successful login are included.
    """
    takeovers = materialize(
        guessed_passwords(read_user_logins(spark, source)).selectExpr(
            "msg_id", "user_id", "success_ip AS ip", "success_time"
        )
    )
    requests = read_history(spark, source, "requests", "user_id", "ip", "timest")
    return with_subsequent_request_stats(
        takeovers, "success_time", requests, ["user_id", "ip"], TAKEOVER_SPAN
    )


def spread_attack_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Find windows where one address fails on many accounts, or many addresses on one account."""
    failed_logins = read_failed_logins(spark, source, "event_time")
    subjects = explode_alternatives(
        {"kind": lit("address"), "subject": col("ip")},
        {"kind": lit("account"), "subject": col("user_id").cast("string")},
    )
    return (
        SPREAD_WINDOWS.count(failed_logins, "event_time", ["user_id", "ip"])
        .select("window_end", "cnt", subjects)
        .groupBy("window_end", "kind", "subject")
        .agg(count("*").alias("n_distinct"), F.sum("cnt").alias("n_fails"))
        .filter(col("n_distinct") >= MIN_SPREAD)
    )


def attack_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts into connected components over account-address pairs with only failures."""
    failed_pairs = materialize(
        read_table(spark, source, "logins", "user_id", "ip")
        .filter(col("event_type").isin(FAIL, SUCCESS))
        .groupBy("user_id", "ip")
        .agg(bool_and(has_status(FAIL)).alias("only_fails"))
        .filter("only_fails")
        .drop("only_fails")
    )
    # Represent each address by its minimum user id, reducing the bipartite graph to users only.
    representatives = failed_pairs.groupBy("ip").agg(F.min("user_id").alias("anchor"))
    edges = materialize(
        skew_join(failed_pairs, representatives, ["ip"]).select("user_id", "anchor")
    )
    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "user_id"
    )
    members = materialize(
        edges.groupBy("user_id")
        .agg(expr("count_if(user_id = anchor) AS anchored"))
        .join(components, "user_id", "left")
        .withColumn("component", coalesce("component", "user_id"))
    )
    group_stats = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        count("*").alias("n_users"),
        F.sum("anchored").alias("n_addresses"),
    )
    members_with_stats = skew_join(members, group_stats, ["component"])
    return members_with_stats.select("user_id", "group_id", "n_users", "n_addresses")


def attack_address_hops(spark: SparkSession, source: Source) -> DataFrame:
    """Count hops from confirmed attackers, linking addresses that failed on the same account."""
    failed_logins = read_failed_logins(spark, source)
    attackers = get_ip_labels(read_table(spark, source, "ip_reviews")).filter(
        "label = 1"
    )
    distances = find_nearest_sources(
        failed_logins.selectExpr("ip AS node", "user_id AS via").distinct(),
        attackers.selectExpr("ip AS node"),
    )
    return distances.selectExpr("node AS ip", "hops", "source AS source_ip")
