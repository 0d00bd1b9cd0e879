"""Query plan properties that let the jobs scale to large, skewed logs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lag, lit, row_number

from logwarden import settings
from logwarden.operators.deadlines import (
    deadline_alerts,
    own_deadline_alerts,
    snapshot_rule_params,
)
from logwarden.operators.joins import skew_join
from logwarden.operators.runs import FailRuns
from logwarden.operators.timeline import Timeline
from logwarden.plans.flags import flag_periods
from logwarden.plans.hot_pages import hot_page_streaks, sliding_page_counts
from logwarden.plans.login_fails import fail_runs
from logwarden.plans.rule_alerts import rule_backtest_alerts
from logwarden.plans.rule_log import rule_fanout
from tests.support import create_session, measure_shuffle_bytes

NUM_ROWS = 90_000
SKEW_PATTERNS = ("over_time", "at_one_instant", "as_copies")
ORDER = ("time", "msg_id")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def make_skewed_df(spark, skew_pattern: str):
    """Build a DataFrame in which user 0 is a hot key with a third of the rows."""
    is_hot_key = "id % 3 = 0"
    session = create_session(spark, {settings.MIN_SLICE_ROWS.name: 1000})
    return session.range(NUM_ROWS).selectExpr(
        f"IF({is_hot_key}, 0, id % 5000 + 1) AS user_id",
        f"IF({is_hot_key} AND {skew_pattern != 'over_time'}, 0, id) AS time",
        f"IF({is_hot_key} AND {skew_pattern == 'as_copies'}, 0, id) AS msg_id",
        "id AS row_no",
    )


@pytest.mark.parametrize("spread", SKEW_PATTERNS)
def test_hot_key_is_split_into_small_window_partitions(spark, spread):
    def add_window_columns(df, window):
        return df.withColumns(
            {"place": row_number().over(window), "earlier": lag("time", 4).over(window)}
        )

    skewed_df = make_skewed_df(spark, spread)
    windowed_df = Timeline.look_back(
        skewed_df, ["user_id"], ORDER, 4, add_window_columns
    ).filter("user_id = 0")
    agg_exprs = (F.max("place"), count("*"), count("earlier"))
    max_partition_rows, row_count, non_null_lag_count = windowed_df.agg(
        *agg_exprs
    ).first()
    assert max_partition_rows < NUM_ROWS / 15
    assert (row_count, non_null_lag_count) == (NUM_ROWS // 3, NUM_ROWS // 3 - 4)


@pytest.mark.parametrize("keys", [["user_id"], []])
@pytest.mark.parametrize("spread", SKEW_PATTERNS)
def test_running_totals_carry_across_slices(spark, spread, keys):
    skewed_df = make_skewed_df(spark, spread)
    timeline = Timeline.plan(skewed_df, keys, ORDER)
    assert len(timeline.large) == 1
    numbered_df = timeline.running(
        skewed_df.filter("user_id = 0"), number=(F.sum, lit(1))
    )
    assert (
        numbered_df.agg(count_distinct("number"), F.max("number")).first()
        == (NUM_ROWS // 3,) * 2
    )


def test_deadlines_beyond_login_time_range_are_also_sliced(spark, monkeypatch):
    logins_df = make_skewed_df(spark, "over_time").selectExpr(
        "user_id",
        "msg_id",
        "time AS event_time",
        "IF(msg_id % 2 = 1, 'fail', 'success') AS event_type",
        "1000 AS duration_s",
        "1 AS max_times",
    )
    runs = FailRuns.of(logins_df, ["user_id"], note=snapshot_rule_params())
    captured_timelines = []
    original_running = Timeline.running

    def spy_on_running(timeline, rows, **totals):
        captured_timelines.append(timeline)
        return original_running(timeline, rows, **totals)

    monkeypatch.setattr(Timeline, "running", spy_on_running)
    # The hot user fails every other login; half of the other 5000 users always fail.
    assert deadline_alerts(runs).count() == 2500
    (sample,) = captured_timelines[-1].large
    assert min(position.major for position in sample) >= 1_000_000


@pytest.mark.parametrize("has_hot_user", [False, True])
def test_runs_do_not_shuffle_derivable_columns(spark, has_hot_user):
    df = make_skewed_df(spark, "over_time").filter(f"user_id > 0 OR {has_hot_user}")
    logins_df = df.selectExpr(
        "*",
        "time AS event_time",
        "'fail' AS event_type",
        "10 AS duration_s",
        "1 AS max_times",
    )
    runs = FailRuns.of(logins_df, ["user_id"], note=snapshot_rule_params("user_id"))
    assert bool(runs.timeline.large) == has_hot_user
    baseline_writer = (
        logins_df.drop("time", "row_no")
        .repartition("user_id")
        .write.format("noop")
        .mode("append")
    )
    shuffle_bytes = sum(
        measure_shuffle_bytes(spark, lambda: own_deadline_alerts(runs).collect())
    )
    assert shuffle_bytes < 1.15 * sum(
        measure_shuffle_bytes(spark, baseline_writer.save)
    )


def test_aqe_splits_skewed_join_between_two_aggregations(spark, plan_of):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    ids_df = create_session(spark, skew_conf).range(NUM_ROWS)
    skewed_df = ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    result_df = (
        joined_df.groupBy("key")
        .agg(F.max("value"), F.max("count"))
        .filter("`max(count)` > 1")
    )
    assert len(result_df.collect()) == 1
    assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (rule_fanout, 0),
        (sliding_page_counts, 1),
        (flag_periods, 1),
        (fail_runs, 1),
        (rule_backtest_alerts, 1),
    ],
)
def test_plans_avoid_extra_shuffles_and_expensive_operators(
    spark, sample_tables, plan_of, job, shuffles
):
    plan = plan_of(job(spark, sample_tables))
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_ranking_prunes_columns_and_limits_rows_before_shuffle(
    spark, sample_tables, plan_of
):
    plan = plan_of(hot_page_streaks(spark, sample_tables))
    assert "ReadSchema: struct<timest:bigint,req_uri:string>" in plan
    assert "PushedFilters: [IsNotNull(timest), IsNotNull(req_uri)]" in plan
    assert re.search("WindowGroupLimit.*Partial", plan)
