"""Unsupervised login anomaly detection against per-user baselines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, when

from logwarden.functions.fields import FAIL, SUCCESS, has_status
from logwarden.functions.times import DAY
from logwarden.operators.joins import skew_join
from logwarden.sources.tables import Source, read_table

PARTS_OF_DAY = 6


def login_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each login's address, time of day and outcome against the user's other logins.

    Each ``*_surprise`` column is a surprisal in bits (negative log2 probability), and ``score`` is
    their sum. Address and time baselines use only successful logins, so an attacker cannot poison
    them with repeated failures. A null address has zero address surprisal.
    """
    logins = read_table(spark, source, "logins", "user_id", "event_time").withColumns(
        {
            "day_part": expr(f"int(pmod(event_time, {DAY}) DIV {DAY // PARTS_OF_DAY})"),
            "failed": has_status(FAIL).cast("int"),
            "entered": has_status(SUCCESS).cast("int"),
        }
    )
    successes_by_day_part = [
        expr(f"sum(IF(day_part = {part}, entered, 0))") for part in range(PARTS_OF_DAY)
    ]
    user_baselines = logins.groupBy("user_id").agg(
        count("*").alias("logins"),
        F.sum("failed").alias("fails"),
        F.sum("entered").alias("entries"),
        array(*successes_by_day_part).alias("entries_by_part"),
    )
    successes_by_address = (
        logins.filter("entered = 1")
        .groupBy("user_id", "ip")
        .agg(count("*").alias("entries_here"))
    )
    # Leave-one-out: exclude each login from the counts used to score it.
    other_successes = "entries - entered"
    address_surprisal = _smoothed_surprisal(
        "coalesce(entries_here, 0) - entered", other_successes, choices=2
    )
    surprisals = {
        "address_surprise": when(col("ip").isNull(), 0.0).otherwise(address_surprisal),
        "hour_surprise": _smoothed_surprisal(
            "entries_by_part[day_part] - entered", other_successes, PARTS_OF_DAY
        ),
        "outcome_surprise": _smoothed_surprisal(
            "IF(failed = 1, fails, logins - fails) - 1", "logins - 1", 2
        ),
    }
    enriched_logins = skew_join(
        skew_join(logins, successes_by_address, ["user_id", "ip"], "left"),
        user_baselines,
        ["user_id"],
    )
    return (
        enriched_logins.withColumns(surprisals)
        .select("msg_id", "user_id", "ip", "event_type", "event_time", *surprisals)
        .withColumn("score", expr(" + ".join(surprisals)))
    )


def _smoothed_surprisal(count_expr: str, total_expr: str, choices: int) -> Column:
    """Return the surprisal in bits, with Laplace smoothing over ``choices`` categories."""
    return expr(f"log2(({total_expr} + {choices}) / ({count_expr} + 1))")
