"""Boundary cases with hand-calculated expected results, and the jobs' side outputs."""

from logwarden.plans.flags import active_flags
from logwarden.plans.late_data import (
    hot_pages_arrival_replay,
    late_count_updates,
    page_counts_with_lateness,
)
from logwarden.plans.rule_alerts import dynamic_rule_backfill, rule_alerts_per_run
from logwarden.sinks.store import Store
from logwarden.streaming.hot_pages import HotPages, hot_pages_job
from logwarden.streaming.loads import login_log_load
from logwarden.streaming.login_fails import fails_then_success_stream
from logwarden.streaming.rules import dynamic_rule_job, rule_table_upsert
from logwarden.streaming.runner import RUN_INCREMENTALLY
from tests.support import MIDNIGHT as T
from tests.support import (
    make_login_line,
    make_request_line,
    requests,
    collect_sorted_rows,
    write_tables,
)


def write_lateness_boundary_inputs(base_dir):
    """Write a line for the window ending at 5 s after each of four boundary watermarks."""
    offsets_ms = [5998, 0, 5999, 1, 6998, 2, 6999, 3]
    urls = ["/m", "/a", "/m", "/a", "/m", "/b", "/m", "/a"]
    lines = [
        (n, T + n, make_request_line(T + offset_ms, url))
        for n, (offset_ms, url) in enumerate(zip(offsets_ms, urls))
    ]
    return write_tables(base_dir, req_log=lines)


def test_lines_are_classified_as_on_time_late_or_dropped_at_exact_boundaries(
    spark, tmp_path
):
    counts_df = page_counts_with_lateness(
        spark, write_lateness_boundary_inputs(tmp_path)
    )
    assert [
        row[1:] for row in collect_sorted_rows(counts_df) if row[0] <= T + 10_000
    ] == [
        ("/a", 1, 1, 1),
        ("/b", 0, 1, 0),
        ("/a", 3, 0, 0),
        ("/b", 1, 0, 0),
        ("/m", 4, 0, 0),
    ]


def test_accepted_late_lines_update_their_counts(spark, tmp_path):
    updates_df = late_count_updates(spark, write_lateness_boundary_inputs(tmp_path))
    assert collect_sorted_rows(updates_df) == [
        (3, T + 5000, "/a", 2),
        (5, T + 5000, "/b", 1),
    ]


def test_replay_ranks_early_update_twice_and_later_update_separately(spark, tmp_path):
    replayed_df = hot_pages_arrival_replay(
        spark, write_lateness_boundary_inputs(tmp_path)
    )
    assert [
        row[1:] for row in collect_sorted_rows(replayed_df) if row[0] == T + 5000
    ] == [
        (None, "/a#-#/a#-#", 2),
        (T + 6998, "/b#-#", 1),
    ]


def make_login_attempts(*rows: tuple) -> list[tuple]:
    return [
        (n, T + offset_ms, user, "h", status, T + offset_ms)
        for n, (offset_ms, user, status) in enumerate(rows)
    ]


def test_flag_active_interval_includes_start_and_excludes_expiry(spark, tmp_path):
    source = write_tables(
        tmp_path, logins=make_login_attempts(*[(0, 1, "fail"), (1, 2, "fail")] * 3)
    )
    assert collect_sorted_rows(active_flags(spark, source)) == [
        (T, "logfail1", 120_000),
        (T + 60_000, "logfail1", 60_000),
        (T + 60_000, "logfail2", 60_001),
        (T + 120_000, "logfail2", 1),
    ]


def test_login_at_exact_deadline_extends_or_ends_failure_run(spark, tmp_path):
    rows = [(offset_ms, user, "fail") for user in (1, 2, 3, 4) for offset_ms in (0, 1)]
    rows += [(10_000, 1, "fail"), (10_001, 2, "fail")]
    rows += [
        (2, 3, "fail"),
        (10_000, 3, "success"),
        (2, 4, "fail"),
        (10_001, 4, "success"),
    ]
    changes = [
        (1, T, 5, "add", ["userId"], 10, 2),
        (2, T + 1, 5, "update", ["userId"], 1, 99),
    ]
    source = write_tables(
        tmp_path, logins=make_login_attempts(*rows), rule_changes=changes
    )
    alerts_df = rule_alerts_per_run(spark, source).select(
        "user_id", "version_id", "last_fail_time", "fire_time"
    )
    assert collect_sorted_rows(alerts_df) == [
        (1, 1, T + 10_000, T + 10_000),
        (4, 1, T + 2, T + 10_000),
    ]


def write_invalid_logs(base_dir):
    login = make_login_line(T, 1, "fail")
    rules = [
        "1,add,{ip},1,1",
        "1,pause,{ip},1,1",
        "2,add,{host},1,1",
        "3,add,{ip},-1,1",
        "# note",
    ]
    return write_tables(
        base_dir / "in",
        login_log=[
            (1, T + 5000, login),
            (2, T + 5001, login),
            (3, T, None),
            (4, T, f" {login}"),
        ],
        login_rule=[(10 + n, T, line) for n, line in enumerate(rules)],
        rule_changes=[(1, T, None, "add", [], 1, 1), (2, T, 1, "add", ["ip"], 1, None)],
    )


EXPECTED_LOGIN_REJECTIONS = [(2, "late"), (3, "no_line"), (4, "bad_time")]
EXPECTED_RULE_REJECTIONS = [
    (11, "unknown_state"),
    (12, "unknown_key"),
    (13, "bad_duration"),
    (14, "too_few_fields"),
]


def collect_rejection_reasons(spark, job, base_dir, table: str) -> list[tuple]:
    job(spark, write_invalid_logs(base_dir), base_dir)
    rejected_df = spark.read.parquet(f"{base_dir}/{table}").filter("reason IS NOT NULL")
    return collect_sorted_rows(rejected_df.select("msg_id", "reason"))


def test_rule_job_records_rejected_logins_and_rule_changes(spark, tmp_path):
    assert (
        collect_rejection_reasons(spark, dynamic_rule_job, tmp_path, "set_aside")
        == EXPECTED_LOGIN_REJECTIONS + EXPECTED_RULE_REJECTIONS
    )


def test_rule_table_upsert_records_rejected_rule_changes(spark, tmp_path):
    assert (
        collect_rejection_reasons(spark, rule_table_upsert, tmp_path, "set_aside")
        == EXPECTED_RULE_REJECTIONS
    )


def test_fails_then_success_stream_records_rejected_logins(spark, tmp_path):
    assert (
        collect_rejection_reasons(
            spark, fails_then_success_stream, tmp_path, "set_aside"
        )
        == EXPECTED_LOGIN_REJECTIONS
    )


def test_login_load_quarantines_malformed_lines_but_not_late_ones(spark, tmp_path):
    assert (
        collect_rejection_reasons(spark, login_log_load, tmp_path, "logins")
        == EXPECTED_LOGIN_REJECTIONS[1:]
    )


def test_rule_backfill_reports_invalid_changes(spark, tmp_path):
    actual = collect_rejection_reasons(
        spark, dynamic_rule_backfill, tmp_path, "invalid_changes"
    )
    assert actual == [(1, "no_rule_id"), (2, "no_max_times")]


def test_page_counts_include_line_only_in_windows_open_on_arrival(spark, tmp_path):
    lines = [
        *requests((0, "/a")),
        *[(n, T + 6998 + n, make_request_line(T, "/a")) for n in (1, 2)],
    ]
    hot_pages_job(spark, write_tables(tmp_path / "in", req_log=lines), tmp_path)
    hot_pages = HotPages(
        spark, tmp_path, Store(spark, tmp_path / "store"), RUN_INCREMENTALLY
    )
    assert collect_sorted_rows(hot_pages.counts.read()) == [
        (T + 5000, "/a", 2),
        (T + 10_000, "/a", 3),
    ]
