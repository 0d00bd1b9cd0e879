"""How much of its intermediate tables the rule job reads back. All logins are synthetic."""

from functools import partial

from pyspark.sql.functions import col, expr

from logwarden import settings
from logwarden.functions.times import HOUR
from logwarden.operators.rules import fan_out_as_of_arrival, build_rule_versions
from logwarden.operators.runs import FailRuns
from logwarden.scratch import enable_concurrent_writers, materialize
from logwarden.sources.tables import read_table
from logwarden.streaming.rules import dynamic_rule_job
from logwarden.streaming.runner import RUN_INCREMENTALLY
from tests.support import MIDNIGHT as T
from tests.support import (
    append_stream_files,
    logins,
    collect_sorted_rows,
    create_session,
    collect_stage_metrics,
    write_tables,
)


def measure_input_records(spark, action) -> list[int]:
    return [stage.inputRecords() for stage in collect_stage_metrics(spark, action)]


def test_first_batch_reads_only_required_rows_for_each_table(spark, tmp_path):
    login_rows = logins(
        *[(20_000 * n + user, user, "fail") for user in range(200) for n in range(5)]
    )
    malformed_rows = [(-n, T, "junk") for n in range(1, 301)]
    rules = [(1, T, "1,add,{userId},10,1")]
    source = write_tables(
        tmp_path, login_log=login_rows + malformed_rows, login_rule=rules
    )
    input_counts = [
        count
        for count in measure_input_records(
            spark, lambda: dynamic_rule_job(spark, source)
        )
        if count > 1
    ]
    # Deadlines (200); rejected rows (300); storing, sampling and keying the logins, and the
    # run states (1000 each); source topics (1301).
    assert sorted(input_counts) == [200, 300, 1000, 1000, 1000, 1000, 1301]


def test_later_batch_reads_only_first_failures_to_write_deadlines(spark, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    append_stream_files(
        source,
        login_rule=[(1, T, "1,add,{userId},10,9")],
        login_log=logins((0, 1, "success")),
    )
    dynamic_rule_job(spark, source, output, RUN_INCREMENTALLY)
    failures = [
        (HOUR + 20_000 * n + user, user, "fail")
        for user in range(200)
        for n in range(5)
    ]
    append_stream_files(source, login_log=logins(*failures))
    stages = collect_stage_metrics(
        spark, lambda: dynamic_rule_job(spark, source, output, RUN_INCREMENTALLY)
    )
    assert (
        max(stage.inputRecords() for stage in stages if stage.outputRecords() == 200)
        == 200
    )


def test_filter_on_sliced_runs_skips_most_unmatched_logins(spark):
    session = create_session(spark, {settings.MIN_SLICE_ROWS.name: 1000})
    enable_concurrent_writers(session)
    attempts_df = session.range(10_000).selectExpr(
        "1 AS user_id",
        "id AS msg_id",
        "id AS event_time",
        "IF(id % 10 = 9, NULL, 'fail') AS event_type",
    )
    runs = FailRuns.of(attempts_df, ["user_id"])
    assert runs.timeline.large
    ninth_failures_df = runs.marked(
        col("in_run"), reused=True, ninth=expr("fails = 9")
    ).filter("ninth")
    assert sum(measure_input_records(session, ninth_failures_df.collect)) < 1200
    assert collect_sorted_rows(ninth_failures_df.select("msg_id")) == [
        (n,) for n in range(8, 10_000, 10)
    ]


def test_materialize_partitions_only_when_no_sort_is_needed(spark):
    def make_flagged_df(session):
        return session.range(90).selectExpr(
            "id", "IF(id % 3 = 0, NULL, id % 3 = 1) AS flag"
        )

    isolated_session = spark.newSession()
    enable_concurrent_writers(isolated_session)
    for df, expected_rows_read in (
        (make_flagged_df(spark), 90),
        (make_flagged_df(isolated_session), 30),
    ):
        stages = collect_stage_metrics(spark, partial(materialize, df, ["flag"]))
        assert not any(stage.peakExecutionMemory() for stage in stages)
        materialized_df = materialize(df, ["flag"])
        assert collect_sorted_rows(materialized_df) == collect_sorted_rows(df)
        assert measure_input_records(spark, materialized_df.filter("flag").collect) == [
            expected_rows_read
        ]
        assert materialize(df.limit(0), ["flag"]).filter("flag").count() == 0


def test_fan_out_does_not_recompute_rule_versions(spark, awkward_tables):
    versions = build_rule_versions(read_table(spark, awkward_tables, "rule_changes"))
    keyed_df = fan_out_as_of_arrival(
        read_table(spark, awkward_tables, "logins"), versions
    )
    assert not [path for path in keyed_df.inputFiles() if "rule_changes" in path]


def test_stale_deadline_alerts_on_later_run_despite_malformed_and_duplicate_lines(
    spark, tmp_path
):
    first_run = logins((0, 1, "fail"), (1000, 1, "success"))
    second_run = logins(
        (9000, 1, "fail"), (10_000, 1, "fail"), (10_001, 1, "fail"), (11_000, 1, "x")
    )
    login_rows = [*first_run, *second_run, second_run[0], (-1, T, None), (-2, T, "")]
    rules = [(1, T, "1,add,{userId},10,1")] * 2 + [(2, T, None)]
    source = write_tables(tmp_path / "in", login_log=login_rows, login_rule=rules)
    assert collect_sorted_rows(dynamic_rule_job(spark, source, tmp_path / "out")) == [
        (1, "{userId=1}", T + 10_000, 1, T + 9000, T + 10_000, "loginfail times:3")
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "set_aside")).select(
        "topic", "msg_id"
    )
    assert collect_sorted_rows(rejected_df) == [
        ("login_log", -2),
        ("login_log", -1),
        ("login_rule", 2),
    ]
