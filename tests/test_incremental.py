"""Test that micro-batches process only affected data and propagate corrections to every table."""

import os
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from logwarden import settings
from logwarden.functions.times import DAY, HOUR
from logwarden.plans.late_data import late_warning_corrections
from logwarden.sinks.file_store import FileStore
from logwarden.sinks.keyed_table import HOUR_SLOTS, KeyedTable
from logwarden.sinks.store import Store
from logwarden.sinks.warnings import warning_table
from logwarden.sources.topics import Topic
from logwarden.streaming.hot_pages import hot_pages_job, hot_pages_watermarked
from logwarden.streaming.loads import distinct_logins, login_dedup_stream
from logwarden.streaming.login_fails import (
    flagged_requests_stream,
    login_fail_job,
    open_fail_runs_stream,
)
from logwarden.streaming.publishing import store_publish_job
from logwarden.streaming.rules import dynamic_rule_job, rule_fanout_stream
from logwarden.streaming.runner import RUN_INCREMENTALLY
from tests.support import MIDNIGHT as T
from tests.support import (
    assert_matches_sql,
    append_stream_files,
    make_login_line,
    logins,
    make_request_line,
    requests,
    collect_sorted_rows,
    create_session,
    load_reference_sql,
    write_tables,
)


class WriteTracker:
    """Track data written to a job's tables after the tracker is created."""

    def __init__(self, output: Path):
        self._output = output
        self._before = set(output.rglob("*.parquet"))

    def to(self, table: str, column: str) -> list:
        new_files = set((self._output / table).rglob("*.parquet")) - self._before
        return sorted(
            value
            for file in new_files
            for value in pq.ParquetFile(file).read()[column].to_pylist()
        )


def make_single_file_topics(input_dir: Path) -> dict[str, Topic]:
    names = ("login_log", "login_rule", "req_log")
    return {
        n: Topic(f"{input_dir}/{n}.parquet", options={"maxFilesPerTrigger": "1"})
        for n in names
    }


def fails(start_ms: int, user: int) -> list[tuple]:
    return logins(*[(start_ms + 1000 * n, user, "fail") for n in range(3)])


def test_late_event_after_many_batches_recomputes_only_affected_user(spark, tmp_path):
    session = create_session(spark, {settings.MAX_UNMERGED_UPSERTS.name: 4})
    input_dir = tmp_path / "in"
    output = tmp_path / "out"
    for minute in range(6):
        append_stream_files(
            input_dir,
            login_log=logins(*[(60_000 * minute, user, "fail") for user in range(5)]),
        )
    open_runs_df = open_fail_runs_stream(
        session, make_single_file_topics(input_dir), output
    )
    assert [row[1] for row in collect_sorted_rows(open_runs_df)] == [6] * 5

    writes = WriteTracker(output)
    append_stream_files(input_dir, login_log=logins((90_000, 1, "success")))
    open_runs_df = open_fail_runs_stream(
        session, make_single_file_topics(input_dir), output
    )
    assert [row[1] for row in collect_sorted_rows(open_runs_df)] == [6, 4, 6, 6, 6]
    assert set(writes.to("run_states", "user_id")) == {1}
    assert writes.to("open_runs", "user_id") == writes.to("logins", "user_id") == [1]


def test_late_event_reranks_only_affected_windows(spark, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    append_stream_files(
        source, req_log=requests(*[(5000 * n, "/z") for n in range(50)])
    )
    hot_pages_job(spark, source, output, RUN_INCREMENTALLY)
    writes = WriteTracker(output)
    append_stream_files(source, req_log=requests((21_000, "/a"), (400_000, "/new")))
    assert (T + 25_000, "/z#-#/a#-#", 2) in collect_sorted_rows(
        hot_pages_job(spark, source, output, RUN_INCREMENTALLY)
    )
    affected_windows = [T + end for end in (25_000, 30_000, 405_000, 410_000)]
    assert (
        writes.to("page_counts", "window_end")
        == writes.to("rankings", "window_end")
        == affected_windows
    )


def test_idle_login_topic_causes_no_rewrites(spark, tmp_path):
    source = append_stream_files(tmp_path / "in", login_log=fails(0, 1))
    output = tmp_path / "out"
    for offset_ms in (10_000, 20_000):
        writes = WriteTracker(output)
        append_stream_files(
            source, req_log=requests((offset_ms, "/", 1), (offset_ms + 1, "/", 2))
        )
        assert (
            flagged_requests_stream(spark, source, output, RUN_INCREMENTALLY).count()
            == 0
        )
        assert writes.to("requests", "msg_id") == [offset_ms, offset_ms + 1]
        assert writes.to("flagged_requests", "msg_id") == [offset_ms]
    append_stream_files(source, login_log=fails(12_000, 2))
    flagged_df = flagged_requests_stream(spark, source, output).select("msg_id")
    assert collect_sorted_rows(flagged_df) == [(10_000,), (20_000,), (20_001,)]


def test_deadlines_are_not_rewritten_or_evaluated_until_due(spark, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    rules = [(1, T, "1,add,{userId},1000000000,1")]
    append_stream_files(source, login_rule=rules, login_log=fails(0, 1) + fails(0, 2))
    dynamic_rule_job(spark, source, output, RUN_INCREMENTALLY)
    writes = WriteTracker(output)
    append_stream_files(source, login_log=fails(HOUR, 2) + fails(HOUR, 3))
    dynamic_rule_job(spark, source, output, RUN_INCREMENTALLY)
    assert writes.to("deadlines", "group_key") == ["{userId=3}"]
    assert "{userId=1}" not in writes.to("run_states", "group_key")
    assert writes.to("rule_changes", "msg_id") == []
    assert not list((output / "alerts").rglob("*.parquet"))
    alerts_df = dynamic_rule_job(spark, source, output).select("user_id", "msg")
    assert collect_sorted_rows(alerts_df) == [
        (user, f"loginfail times:{n}") for user, n in [(1, 3), (2, 6), (3, 3)]
    ]


def test_late_rule_update_rekeys_only_affected_rule_from_arrival_time(spark, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    rules = [(1, T, "1,add,{ip},10,2"), (2, T, "2,add,{ip},10,2")]
    rule_fanout_stream(
        spark,
        append_stream_files(source, login_rule=rules, login_log=fails(0, 1)),
        output,
    )
    writes = WriteTracker(output)
    append_stream_files(source, login_rule=[(3, T + 2000, "2,update,{userId},10,2")])
    assert rule_fanout_stream(spark, source, output).count() == 6
    assert writes.to("keyed_logins", "group_key") == ["{userId=1}"]


def test_rule_alerts_match_sql_with_out_of_order_logins_and_rules(spark, tmp_path):
    rng = Random(3)
    statuses = ["fail"] * 3 + ["success"]
    offsets_ms = sorted(rng.randrange(300) * 1000 for _ in range(400))
    lines = [
        make_login_line(T + offset_ms, rng.randrange(4), rng.choice(statuses))
        for offset_ms in offsets_ms
    ]
    login_rows = [
        (n, T + offset_ms + rng.randrange(6000), line)
        for n, (offset_ms, line) in enumerate(zip(offsets_ms, lines))
    ]
    changes = [
        "1,add,{userId},20,2",
        "2,add,{#},45,1",
        "1,update,{userId},7,1",
        "2,delete,{#},0,0",
    ]
    rules = [(n, T + 70_000 * n, line) for n, line in enumerate(changes)]
    batch_by_msg_id = [
        n // 100 if rng.random() < 0.9 else rng.randrange(4) for n in range(400)
    ]
    for batch, rule in enumerate([rules[1], rules[3], rules[0], rules[2]]):
        batch_rows = [row for row in login_rows if batch_by_msg_id[row[0]] == batch]
        append_stream_files(tmp_path / "in", login_log=batch_rows, login_rule=[rule])
    alerts_df = dynamic_rule_job(
        spark, make_single_file_topics(tmp_path / "in"), tmp_path / "out"
    )
    full_tables = write_tables(
        tmp_path / "whole", login_log=login_rows, login_rule=rules
    )
    assert (
        assert_matches_sql(alerts_df, load_reference_sql(dynamic_rule_job), full_tables)
        > 20
    )


def test_retracted_warning_removes_flag_and_reverts_ttl_extension(spark, tmp_path):
    source = tmp_path / "in"
    output = tmp_path / "out"
    publish_dir = tmp_path / "site"
    first_batch = (
        fails(0, 1)
        + fails(0, 2)
        + fails(HOUR, 2)
        + fails(0, 3)
        + logins((2 * HOUR, 9, "fail"))
    )
    append_stream_files(
        source,
        login_log=first_batch,
        req_log=requests((HOUR, "/new"), (2 * HOUR, "/open")),
    )
    assert (
        store_publish_job(spark, source, output, RUN_INCREMENTALLY, publish_dir).count()
        == 4
    )
    external_store = FileStore(publish_dir)
    initial_inodes = {file: file.stat().st_ino for file in publish_dir.iterdir()}
    assert (
        external_store.get("logfail1", T + 121_999)
        == external_store.get("logfail2", T + HOUR)
        == "yes"
    )
    assert (
        external_store.get("logfail1", T + 122_000)
        is external_store.get("unknown/key", T)
        is None
    )

    successes = logins((1500, 1, "success"), (HOUR + 500, 2, "success"))
    append_stream_files(source, login_log=successes, req_log=requests((0, "/old")))
    expected = [
        ("hoturl", "/new#-#", None),
        *[(f"logfail{n}", "yes", T + 122_000) for n in (2, 3)],
    ]
    assert (
        collect_sorted_rows(
            store_publish_job(spark, source, output, RUN_INCREMENTALLY, publish_dir)
        )
        == expected
    )
    assert collect_sorted_rows(Store(spark, f"{output}/store").read()) == expected
    assert external_store.get("logfail1", T + 3000) is None
    unchanged_files = {
        file.name
        for file, inode in initial_inodes.items()
        if file.stat().st_ino == inode
    }
    assert unchanged_files == {"key-hoturl.json", "key-logfail3.json"}


def test_replayed_batch_is_not_republished(spark, tmp_path):
    source = append_stream_files(tmp_path / "in", login_log=fails(0, 1))
    output = tmp_path / "out"
    login_fail_job(
        spark, source, output, publisher=FileStore(tmp_path / "first").publish
    )
    for commit_file in (output / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    login_fail_job(
        spark, source, output, publisher=FileStore(tmp_path / "again").publish
    )
    assert FileStore(tmp_path / "first").get("logfail1", T) == "yes"
    assert not list((tmp_path / "again").glob("*"))


def test_corrections_propagate_to_streaming_tables_as_log_grows(spark, tmp_path):
    def make_late_login(offset_ms: int, user: int, status: str) -> tuple:
        return -offset_ms - user, T + DAY, make_login_line(T + offset_ms, user, status)

    source, output = tmp_path / "in", tmp_path / "out"
    late_logins = [make_late_login(1500, 1, "success"), make_late_login(500, 2, "fail")]
    append_stream_files(source, login_log=fails(0, 1) + fails(0, 2)[:2] + late_logins)
    assert [row.user_id for row in login_fail_job(spark, source, output).collect()] == [
        1
    ]
    for warned_users in ([2], [2, 3]):
        late_warning_corrections(spark, source, output)
        stored_warnings = warning_table(spark, output).read().collect()
        assert sorted(row.user_id for row in stored_warnings) == warned_users
        flags = collect_sorted_rows(
            Store(spark, f"{output}/store").read().select("store_key")
        )
        assert flags == [(f"logfail{user}",) for user in warned_users]
        append_stream_files(source, login_log=fails(HOUR, warned_users[-1] + 1))
    assert collect_sorted_rows(
        login_fail_job(spark, source, output).select("user_id")
    ) == [(2,), (3,), (4,)]


def test_dedup_keeps_earliest_arrival_when_delivered_out_of_order(spark, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    append_stream_files(
        source, logins=[(n, T + 9000, n, "a", "fail", T) for n in range(5)]
    )
    login_dedup_stream(spark, source, output)
    writes = WriteTracker(output)
    append_stream_files(
        source,
        logins=[(7, T + 1000, 1, "a", "fail", T), (8, T + DAY, 2, "a", "fail", T)],
    )
    login_dedup_stream(spark, source, output)
    assert [
        row[0] for row in collect_sorted_rows(distinct_logins(spark, output).read())
    ] == [0, 2, 3, 4, 7]
    assert writes.to("logins", "msg_id") == [1, 7]


def test_watermarked_job_accounts_for_every_line(spark, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    future_dated = (-1, T, make_request_line(T + DAY, "/ahead"))
    batches = [
        [future_dated, (-2, T, "junk")],
        requests((1000, "/a"), (60_000, "/b")),
        requests((2000, "/c")),
    ]
    for messages in batches:
        ranked_df = hot_pages_watermarked(
            spark, append_stream_files(source, req_log=messages), output
        )
    assert [row[1] for row in collect_sorted_rows(ranked_df)] == ["/a#-#"] * 2
    quarantined_df = spark.read.parquet(f"{output}/set_aside").select(
        "msg_id", "reason"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (-2, "too_few_fields"),
        (-1, "dated_ahead"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/dropped").select("page_counts")
    ) == [(2,)]


@pytest.mark.parametrize("written", [0, T + HOUR, T + 900 * DAY])
def test_text_source_results_are_independent_of_file_mtime(spark, tmp_path, written):
    tied_logins = [
        (2, "fail"),
        (2, "fail"),
        (2, "success"),
        (2, "fail"),
        *[(1, "fail")] * 3,
    ]
    files = {
        "req_log": [make_request_line(T, "/a")] * 2,
        "login_log": [make_login_line(T, user, status) for user, status in tied_logins],
        "login_rule": ["1,add,{ip},10,0", "1,update,{userId},10,2"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
        os.utime(tmp_path / name, (0, written / 1000))
    source = {name: Topic(str(tmp_path / name), "text") for name in files}
    assert collect_sorted_rows(hot_pages_job(spark, source)) == [
        (T + 5000, "/a#-#", 2),
        (T + 10_000, "/a#-#", 2),
    ]
    assert collect_sorted_rows(login_fail_job(spark, source).select("user_id")) == [
        (1,)
    ]
    assert collect_sorted_rows(dynamic_rule_job(spark, source).select("group_key")) == [
        ("{userId=1}",)
    ]


def test_text_line_ids_increase_across_file_splits(spark, tmp_path):
    session = create_session(spark, {"spark.sql.files.maxPartitionBytes": 50})
    lines = [""] * 120 + [str(n) for n in range(200)]
    (tmp_path / f"since={T}.rules").write_text("\n".join(lines))
    messages_df = Topic(str(tmp_path), "text", timed=False).read(session)
    ids, arrival_times, actual_lines = zip(
        *collect_sorted_rows(
            messages_df.selectExpr("msg_id", "unix_millis(arrived_at)", "line")
        )
    )
    assert (len(set(ids)), set(arrival_times), list(actual_lines)) == (
        len(lines),
        {T},
        lines,
    )


@pytest.mark.parametrize("unmerged", [0, 30])
def test_keyed_table_prunes_partitions_by_time_range(spark, tmp_path, unmerged):
    session = create_session(spark, {settings.MAX_UNMERGED_UPSERTS.name: unmerged})
    table = KeyedTable(session, tmp_path, "id bigint", ["id"], times=["id"])
    for hour in (0, 1, 2):
        table.upsert(
            session.range(hour * HOUR, hour * HOUR + 2, numPartitions=1), newest=hour
        )
    filtered_df = table.during((HOUR + 1, HOUR + 9))
    assert (
        collect_sorted_rows(filtered_df) == [(HOUR + 1,)]
        and len(filtered_df.inputFiles()) == 1
    )
    table.upsert(
        session.range(HOUR_SLOTS * HOUR, HOUR_SLOTS * HOUR + 1, numPartitions=1)
    )
    assert len(table.read().inputFiles()) == (4 if unmerged else 3)
    assert table.read().count() == 7 and table.marks == {"newest": 2}
