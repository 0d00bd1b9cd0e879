"""Streaming job results and side outputs across restarts, replays and out-of-order delivery."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

from logwarden.catalog import STREAMING_JOBS
from logwarden.files import Journal
from logwarden.sinks.store import Store
from logwarden.sources.formats import UnreadableLineError
from logwarden.sources.topics import Topic
from logwarden.streaming.hot_pages import (
    hot_pages_job,
    hot_pages_watermarked,
    hot_url_store_upsert,
)
from logwarden.streaming.loads import request_log_load
from logwarden.streaming.login_fails import login_fail_job
from logwarden.streaming.rules import dynamic_rule_job, rule_fanout_stream
from logwarden.streaming.runner import RUN_INCREMENTALLY, RUN_TO_COMPLETION, RunMode
from tests.awkward_logs import generate_edge_case_logs
from tests.support import MIDNIGHT as T
from tests.support import (
    assert_matches_sql,
    append_stream_files,
    make_login_line,
    logins,
    make_request_line,
    requests,
    collect_sorted_rows,
    load_reference_sql,
)

EXACT_JOBS = [
    job
    for job in STREAMING_JOBS
    if load_reference_sql(job) and job is not hot_pages_watermarked
]
STREAMED_TABLES = ("req_log", "login_log", "login_rule", "logins")
NUM_BATCHES = 3


def in_parts(order: str) -> list[dict[str, list[tuple]]]:
    """Split the edge-case logs into batches; "out_of_order" delays some rows by one batch."""
    logs, rng = generate_edge_case_logs(), Random(2)
    batches = [{table: [] for table in STREAMED_TABLES} for _ in range(NUM_BATCHES)]
    for table in STREAMED_TABLES:
        for row in logs[table]:
            batch_index = (row[1] >= T - 400_000) + (row[1] >= T + 2000)
            if order == "out_of_order" and batch_index == 1 and rng.random() < 0.3:
                batch_index = 2
            batches[
                NUM_BATCHES - 1 - batch_index if order == "backwards" else batch_index
            ][table].append(row)
    batches[0] |= {table: logs[table] for table in ("kv_store", "rule_changes")}
    return batches


@pytest.mark.parametrize("order", ["in_order", "out_of_order", "backwards"])
@pytest.mark.parametrize("job", EXACT_JOBS)
def test_results_are_independent_of_restarts_and_delivery_order(
    spark, slicing, awkward_tables, tmp_path, job, order
):
    session = slicing if order == "in_order" else spark
    for batch_number, batch in enumerate(in_parts(order), start=1):
        run_mode = (
            RUN_INCREMENTALLY if batch_number < NUM_BATCHES else RUN_TO_COMPLETION
        )
        result_df = job(
            session,
            append_stream_files(tmp_path / "in", **batch),
            tmp_path / "out",
            run_mode,
        )
    assert_matches_sql(result_df, load_reference_sql(job), awkward_tables)


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_micro_batch_replay_is_idempotent(spark, awkward_tables, tmp_path, job):
    job(spark, awkward_tables, tmp_path, RUN_INCREMENTALLY)
    # Without its commit file, Spark treats the micro-batch as failed and replays it.
    for commit_file in (tmp_path / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    assert_matches_sql(
        job(spark, awkward_tables, tmp_path), load_reference_sql(job), awkward_tables
    )


def test_step_that_fails_before_commit_is_retried(spark, tmp_path, monkeypatch):
    source, output = tmp_path / "in", tmp_path / "out"
    hot_pages_job(
        spark,
        append_stream_files(source, req_log=requests((1000, "/a"))),
        output,
        RUN_INCREMENTALLY,
    )
    append_stream_files(source, req_log=requests((2000, "/a"), (60_000, "/z")))

    def fail_write(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "write", fail_write)
        hot_pages_job(spark, source, output, RUN_INCREMENTALLY)
    assert collect_sorted_rows(
        hot_pages_job(spark, source, output, RUN_INCREMENTALLY)
    ) == [
        (T + 5000, "/a#-#", 2),
        (T + 10_000, "/a#-#", 2),
    ]


def test_hot_page_windows_stay_open_for_late_data_until_input_ends(
    spark, tmp_path, capsys
):
    views = [
        (1000, "/a"),
        (2000, "/a"),
        (3000, "/b"),
        (4000, "/c:80"),
        (6000, "/b"),
        (7000, "/b"),
    ]
    source = append_stream_files(
        tmp_path / "in", req_log=[*requests(*views, (11_000, "/a")), (1, T, "junk")]
    )
    output = tmp_path / "out"
    store = Store(spark, f"{output}/store")

    closed_windows_df = hot_pages_job(
        spark, source, output, RunMode(more_to_come=True, echo=5)
    )
    assert collect_sorted_rows(closed_windows_df) == [(T + 5000, "/a#-#/b#-#", 2)]
    assert collect_sorted_rows(store.read()) == [("hoturl", "/a#-#/b#-#", None)]
    assert "/a#-#/b#-#" in capsys.readouterr().out

    assert collect_sorted_rows(hot_pages_job(spark, source, output))[1:] == [
        (T + 10_000, "/b#-#/a#-#", 3),
        (T + 15_000, "/b#-#/a#-#", 2),
        (T + 20_000, "/a#-#", 1),
    ]
    assert collect_sorted_rows(store.read()) == [("hoturl", "/a#-#", None)]
    rejected_df = spark.read.parquet(f"{output}/set_aside").select("line", "reason")
    assert collect_sorted_rows(rejected_df) == [("junk", "too_few_fields")]


def test_running_job_processes_new_files_until_stopped(spark, tmp_path):
    session = spark.newSession()
    output = tmp_path / "out"
    source = append_stream_files(tmp_path / "in", req_log=requests((1000, "/a")))
    store = Store(spark, f"{output}/store")
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            hot_pages_job, session, source, output, RunMode(every="1 second")
        )

        def wait_for(condition) -> None:
            deadline = time.monotonic() + 300
            while not (condition() or job_future.done()):
                assert time.monotonic() < deadline
                time.sleep(0.5)

        try:
            wait_for((output / "rankings").exists)
            append_stream_files(source, req_log=requests((60_000, "/b")))
            wait_for((output / "checkpoint" / "commits" / "1").exists)
        finally:
            for query in session.streams.active:
                query.stop()
    assert collect_sorted_rows(job_future.result()) == [
        (T + 5000, "/a#-#", 1),
        (T + 10_000, "/a#-#", 1),
    ]
    assert collect_sorted_rows(store.read()) == [("hoturl", "/a#-#", None)]


def test_watermark_accepts_late_lines_only_within_allowed_lateness(spark, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    batches = [
        [(1000, "/a"), (11_500, "/b")],
        [(9000, "/a"), (12_500, "/b")],
        [(9001, "/a"), (99_000, "/z")],
    ]
    for views in batches:
        result_df = hot_pages_watermarked(
            spark, append_stream_files(source, req_log=requests(*views)), output
        )
    assert collect_sorted_rows(result_df) == [
        (T + 5000, "/a#-#", 1),
        (T + 10_000, "/a#-#", 2),
        (T + 15_000, "/a#-#/b#-#", 2),
        (T + 20_000, "/b#-#", 2),
    ]


def test_older_window_never_overwrites_a_newer_one(spark, tmp_path):
    source = append_stream_files(tmp_path / "in", kv_store=[("other", "kept", 1)])
    for views in ([(60_000, "/new")], [(1000, "/old"), (2000, "/old")]):
        append_stream_files(source, req_log=requests(*views))
        store_df = hot_url_store_upsert(spark, source, tmp_path / "out")
        assert collect_sorted_rows(store_df) == [
            ("hoturl", "/new#-#", None),
            ("other", "kept", 1),
        ]


def test_each_warning_refreshes_flag_ttl(spark, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    rapid_failures = [
        (offset_ms, 1, "fail") for offset_ms in (0, 10_000, 20_000, 29_999)
    ]
    slow_failures = [(offset_ms, 2, "fail") for offset_ms in (0, 15_000, 30_000)]
    late_row = (5, T + 20_000, make_login_line(T + 14_999, 1, "success"))
    append_stream_files(
        source,
        login_log=[
            *logins(*rapid_failures, *slow_failures, (40_000, 1, "success")),
            late_row,
        ],
    )
    store = Store(spark, f"{output}/store")

    warnings_df = login_fail_job(spark, source, output, RUN_INCREMENTALLY).select(
        "user_id", "last_fail_time"
    )
    assert collect_sorted_rows(warnings_df) == [(1, T + 20_000), (1, T + 29_999)]
    assert collect_sorted_rows(store.read()) == [("logfail1", "yes", T + 149_999)]
    rejected_df = spark.read.parquet(f"{output}/set_aside")
    assert collect_sorted_rows(rejected_df.select("msg_id", "reason")) == [(5, "late")]

    append_stream_files(
        source,
        login_log=logins(
            *[(offset_ms, 1, "fail") for offset_ms in (42_000, 43_000, 44_000)]
        ),
    )
    assert login_fail_job(spark, source, output).count() == 3
    assert collect_sorted_rows(store.read_live(T + 163_999)) == [
        ("logfail1", "yes", T + 164_000)
    ]
    assert collect_sorted_rows(store.read_live(T + 164_000)) == []


def test_strict_mode_fails_on_first_malformed_line(spark, tmp_path):
    failures = logins(*[(offset_ms, 1, "fail") for offset_ms in (0, 1, 2, 60_000)])
    source = append_stream_files(
        tmp_path / "in", login_log=[*failures, (7, T + 9, None), (8, T + 5, "junk")]
    )
    with pytest.raises(UnreadableLineError, match="message 8"):
        login_fail_job(spark, source, tmp_path / "out", strict=True)
    assert not (tmp_path / "out" / "warnings").exists()


def test_rules_runs_and_deadlines_persist_across_restarts(spark, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    first_run = logins((0, 1, "fail"), (1000, 1, "success"), (20_000, 2, "success"))
    append_stream_files(
        source, login_rule=[(1, T, "2,add,{userId#ip},60,1")], login_log=first_run
    )
    assert dynamic_rule_job(spark, source, output, RUN_INCREMENTALLY).count() == 0

    second_run = logins((32_000, 1, "fail"), (33_000, 1, "fail"), (50_000, 1, "fail"))
    append_stream_files(
        source, login_rule=[(2, T + 40_000, "2,delete,{ip},0,0")], login_log=second_run
    )
    expected_run = (1, T + 32_000, T + 33_000, "loginfail times:2")
    assert collect_sorted_rows(dynamic_rule_job(spark, source, output)) == [
        (2, "{userId=1;ip=10.0.0.1}", T + 60_000, *expected_run),
        (2, "{userId=1;ip=10.0.0.1}", T + 92_000, *expected_run),
    ]


def test_idle_rule_stream_does_not_block_logins(spark, tmp_path):
    source = append_stream_files(
        tmp_path / "in",
        login_rule=[(1, T - 86_400_000, "1,add,{ip},10,2")],
        login_log=logins((0, 1, "fail"), (5000, 2, "fail")),
    )
    keyed_df = rule_fanout_stream(spark, source, tmp_path / "out", RUN_INCREMENTALLY)
    assert collect_sorted_rows(keyed_df) == [(1, 1, 1, "{ip=10.0.0.1}", 10, 2)]


def test_recent_log_files_from_two_servers_are_merged_by_event_time(spark, tmp_path):
    source = {"login_log": Topic(f"{tmp_path}/logs", "text")}
    (tmp_path / "logs").mkdir()
    for server, offsets_ms in (("a", (0, 2000, 60_000)), ("b", (1000,))):
        log_file = tmp_path / "logs" / server
        log_file.write_text(
            "".join(
                f"{make_login_line(T + offset_ms, 1, 'fail')}\n"
                for offset_ms in offsets_ms
            )
        )
        os.utime(log_file, (0, (T + 300_000) / 1000))
        warnings_df = login_fail_job(spark, source, tmp_path / "out", RUN_INCREMENTALLY)
    assert collect_sorted_rows(warnings_df.select("last_fail_time")) == [(T + 2000,)]


def test_text_files_load_like_a_topic(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "web.log").write_text(
        make_request_line(T, "/café") + "\njunk\n", "utf-8"
    )
    source = {"req_log": Topic(f"{tmp_path}/logs", "text")}
    loaded_df = request_log_load(spark, source, tmp_path / "out")
    assert collect_sorted_rows(loaded_df.select("timest", "req_uri")) == [(T, "/café")]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/requests").filter(
        "status = 'quarantined'"
    )
    assert collect_sorted_rows(quarantined_df.select("line", "reason")) == [
        ("junk", "too_few_fields")
    ]
