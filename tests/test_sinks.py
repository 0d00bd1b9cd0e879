"""Sink tables and the output that batch jobs write to them."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from logwarden import settings
from logwarden.files import Journal
from logwarden.plans.flags import fail_flag_store_upsert, store_expiry_sweep
from logwarden.plans.hot_pages import hot_pages_backfill
from logwarden.plans.ingest import login_log_strict_check
from logwarden.plans.late_data import late_warning_corrections
from logwarden.plans.login_fails import login_fail_backfill
from logwarden.plans.rule_alerts import dynamic_rule_backfill
from logwarden.plans.rule_log import rule_log_validate
from logwarden.plans.traffic import page_traffic_rollup
from logwarden.scratch import materialize, scratch_scope, shared_folder
from logwarden.sinks.day_table import DayRange
from logwarden.sinks.keyed_table import KeyedTable
from logwarden.sinks.warnings import warning_table
from logwarden.sources.formats import UnreadableLineError
from tests.support import (
    MIDNIGHT,
    assert_matches_sql,
    make_login_line,
    collect_sorted_rows,
    create_session,
    load_reference_sql,
    write_tables,
)

EVE, DAY = date(2020, 9, 13), date(2020, 9, 14)


def create_keyed_table(spark, path) -> KeyedTable:
    table = KeyedTable(spark, path, "id bigint, n bigint", ["id"], col("id") % 2)
    return table.start_from(spark.range(3).selectExpr("id", "0L AS n"))


@pytest.mark.parametrize("unmerged", [0, 1, 30])
def test_upserts_change_only_affected_partitions_and_preserve_snapshots(
    spark, tmp_path, unmerged
):
    session = create_session(spark, {settings.MAX_UNMERGED_UPSERTS.name: unmerged})
    table = create_keyed_table(session, tmp_path)
    snapshot_df = table.read()
    for changes in ("(0, -1), (2, 7), (4, 3)", "(0, 5), (2, -1)", "(4, 6), (8, -1)"):
        table.upsert(session.sql(f"VALUES {changes} AS t(id, n)"), delete=col("n") < 0)
    assert collect_sorted_rows(create_keyed_table(session, tmp_path).read()) == [
        (0, 5),
        (1, 0),
        (4, 6),
    ]
    assert collect_sorted_rows(snapshot_df) == [(0, 0), (1, 0), (2, 0)]
    unchanged_files = set(snapshot_df.inputFiles()) & set(table.read().inputFiles())
    assert len(unchanged_files) == (2 if unmerged == 30 else 1)


@pytest.mark.parametrize("unmerged", [0, 1, 30])
def test_aggregating_table_applies_each_batch_once(spark, tmp_path, unmerged):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    session = create_session(spark, {settings.MAX_UNMERGED_UPSERTS.name: unmerged})
    table = KeyedTable(
        session, tmp_path, "id bigint, n bigint", ["id"], col("id") % 3, sum_by_id
    )
    for batch_id in (0, 1, 1, 2, 3, 3):
        table.upsert(
            session.range(batch_id + 1).withColumn("n", lit(1)), batch_id=batch_id
        )
    assert collect_sorted_rows(table.read()) == [(0, 4), (1, 3), (2, 2), (3, 1)]


def test_failed_rewrite_leaves_table_unchanged(spark, tmp_path):
    table = create_keyed_table(spark, tmp_path)
    with pytest.raises(Exception, match="made-up failure"):
        table.rewrite(
            lambda df: df.withColumn("n", expr("raise_error('made-up failure')"))
        )
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 0), (2, 0)]


def test_batch_is_applied_once_and_old_versions_are_removed(spark, tmp_path):
    table = create_keyed_table(
        create_session(spark, {settings.RETAINED_VERSIONS.name: 1}), tmp_path
    )
    for batch_id in (0, 1, 1, 0, 2):
        table.rewrite(lambda df: df.withColumn("n", col("n") + 1), batch_id)
    assert collect_sorted_rows(table.read()) == [(0, 3), (1, 3), (2, 3)]
    assert len(list(tmp_path.glob("data-*"))) == 2


def test_journal_rejects_write_to_existing_version(spark, tmp_path):
    for version in range(11):
        Journal(spark, str(tmp_path)).write(version, {"number": version})
    journal = Journal(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        journal.write(10, {})
    assert journal.read(journal.latest()) == {"number": 10}


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert shared_folder(spark).removeprefix("file:") in path
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(path)


@pytest.mark.parametrize("backfill", [hot_pages_backfill, login_fail_backfill])
def test_backfill_in_two_ranges_equals_one_run(
    spark, awkward_tables, tmp_path, backfill
):
    partial_df = backfill(spark, awkward_tables, tmp_path, DayRange(first=DAY))
    partial_sql = f"FROM ({load_reference_sql(backfill)}) WHERE event_day >= '{DAY}'"
    assert_matches_sql(partial_df, partial_sql, awkward_tables)
    full_df = backfill(spark, awkward_tables, tmp_path, DayRange(last=EVE))
    assert_matches_sql(full_df, load_reference_sql(backfill), awkward_tables)
    assert ("garbage",) in collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("line")
    )


def test_rerun_clears_day_partition_that_no_longer_has_results(spark, tmp_path):
    def make_attempts(start: int, status: str) -> list[tuple]:
        return [
            (start + n, start, make_login_line(start + n, start, status))
            for n in range(3)
        ]

    login_rows = make_attempts(MIDNIGHT - 60_000, "fail") + make_attempts(
        MIDNIGHT, "fail"
    )
    output = tmp_path / "out"
    initial_df = login_fail_backfill(
        spark, write_tables(tmp_path / "a", login_log=login_rows), output
    )
    assert collect_sorted_rows(initial_df.select("event_day")) == [(EVE,), (DAY,)]
    corrected_source = write_tables(
        tmp_path / "b", login_log=make_attempts(MIDNIGHT, "success")
    )
    assert collect_sorted_rows(
        login_fail_backfill(spark, corrected_source, output).select("event_day")
    ) == [(EVE,)]


@pytest.mark.parametrize(
    "job",
    [
        fail_flag_store_upsert,
        store_expiry_sweep,
        page_traffic_rollup,
        dynamic_rule_backfill,
    ],
)
def test_job_is_idempotent(spark, awkward_tables, tmp_path, job):
    job(spark, awkward_tables, tmp_path)
    assert_matches_sql(
        job(spark, awkward_tables, tmp_path), load_reference_sql(job), awkward_tables
    )


def test_late_corrections_reconcile_streaming_warnings_with_backfill(
    spark, awkward_tables, tmp_path
):
    backfill_sql = f"SELECT msg_id, user_id, fail_ip, last_fail_time FROM ({load_reference_sql(login_fail_backfill)})"
    for _ in range(2):
        late_warning_corrections(spark, awkward_tables, tmp_path)
        stored_df = (
            warning_table(spark, tmp_path).read().drop("msg", "flag_key", "expire_time")
        )
        assert_matches_sql(stored_df, backfill_sql, awkward_tables)


def test_strict_load_is_all_or_nothing(spark, tmp_path, caplog):
    valid_rows = [(n, MIDNIGHT, make_login_line(MIDNIGHT, n, "fail")) for n in range(3)]
    dirty_source = write_tables(
        tmp_path / "dirty", login_log=[*valid_rows, (8, 2, None), (9, 1, "junk")]
    )
    output = tmp_path / "out"
    assert login_log_strict_check(spark, dirty_source, output).count() == 2
    assert "message 9" in caplog.text
    with pytest.raises(UnreadableLineError, match="junk"):
        login_log_strict_check(spark, dirty_source, output, strict=True)
    assert not (output / "logins").exists()

    clean_source = write_tables(tmp_path / "clean", login_log=valid_rows)
    assert login_log_strict_check(spark, clean_source, output, strict=True).count() == 0
    assert spark.read.parquet(f"{output}/logins").count() == 3


def test_rule_lines_are_either_parsed_or_quarantined(spark, tmp_path):
    lines = ["1,add,{ip},1,1", "2,delete,{x},1,1", "1,pause,{ip},1,1", "junk"]
    messages = [(n, n, line) for n, line in enumerate(lines)]
    source = write_tables(tmp_path / "in", login_rule=messages)
    rule_log_validate(spark, source, tmp_path)
    parsed_df = spark.read.parquet(f"{tmp_path}/rule_changes").select(
        "rule_id", "rule_state"
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "msg_id", "effect"
    )
    assert collect_sorted_rows(parsed_df) == [(1, "add"), (2, "delete")]
    assert collect_sorted_rows(quarantined_df) == [
        (2, "unknown_state"),
        (3, "unreadable"),
    ]
