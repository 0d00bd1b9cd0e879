"""Day-partitioned tables across reruns, daily incremental loads and compaction."""

import pytest

from logwarden import schemas
from logwarden.files import Journal
from logwarden.functions.times import DAY, HOUR
from logwarden.plans.compaction import request_table_compaction
from logwarden.plans.estimates import approx_page_visitors
from logwarden.plans.hot_pages import hot_pages_backfill
from logwarden.plans.ingest import login_log_strict_check, quarantine_and_select
from logwarden.plans.traffic import page_traffic_rollup
from logwarden.plans.visits import visit_sessions
from logwarden.sinks.loaded_table import LoadedTable
from logwarden.sources.formats import parse_requests
from logwarden.sources.tables import read_history, read_table
from logwarden.sources.topics import Topic
from tests.support import MIDNIGHT as T
from tests.support import (
    make_login_line,
    logins,
    make_request_line,
    requests,
    collect_sorted_rows,
    write_rows,
    write_tables,
)


def view(
    msg_id: int, offset_ms: int, user: int | None, url: str | None = "/", delay: int = 0
) -> tuple:
    return msg_id, T + offset_ms + delay, T + offset_ms, "view", url, "h", user


def write_daily_inputs(base_dir):
    """Write two daily inputs: 100 visitors, then one new and one late-arriving visitor.

    The second input is returned twice to simulate a replay.
    """
    first_source = write_tables(
        base_dir / "first", requests=[view(n, HOUR, n) for n in range(100)]
    )
    next_day_rows = [view(100, DAY - 1, 100, delay=HOUR), view(101, DAY + HOUR, 101)]
    return [
        first_source,
        *[write_tables(base_dir / "next", requests=next_day_rows)] * 2,
    ]


def test_late_request_is_merged_into_the_stored_sketch_once(spark, tmp_path):
    for source in write_daily_inputs(tmp_path):
        visitors_df = approx_page_visitors(spark, source, tmp_path / "out")
    actual = collect_sorted_rows(
        visitors_df.select("grain", "n_requests", "approx_users")
    )
    assert actual == [("day", 1, 1), ("day", 101, 101), ("week", 102, 102)]


def test_late_request_is_added_to_the_stored_traffic_once(spark, tmp_path):
    for source in write_daily_inputs(tmp_path):
        traffic_df = page_traffic_rollup(spark, source, tmp_path / "out")
    assert collect_sorted_rows(
        traffic_df.filter("grain = 'day'").select("period_start", "cnt")
    ) == [
        (T, 101),
        (T + DAY, 1),
    ]


def test_late_login_is_added_to_the_existing_day_partition(spark, tmp_path):
    late_rows = [(9, T + DAY, make_login_line(T + DAY - 1, 2, "fail"))]
    for name, lines in (
        ("first", logins((0, 1, "fail"))),
        ("next", late_rows),
        ("again", late_rows),
    ):
        login_log_strict_check(
            spark, write_tables(tmp_path / name, login_log=lines), tmp_path
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/logins").select("user_id")
    ) == [(1,), (2,)]


@pytest.mark.parametrize("as_text", [False, True])
def test_backfill_never_overwrites_adjacent_partition_with_partial_data(
    spark, tmp_path, as_text
):
    def backfill_and_count_by_day(name: str, lines: list[tuple]) -> list[int]:
        source = write_tables(tmp_path / name, req_log=lines)
        if as_text:
            (source / "web.log").write_text("\n".join(line for *_, line in lines))
            source = {"req_log": Topic(f"{source}/web.log", "text")}
        result_df = hot_pages_backfill(spark, source, tmp_path)
        return [
            count
            for _, count in collect_sorted_rows(result_df.groupBy("event_day").count())
        ]

    adjacent_day_rows = requests(
        *[(day * DAY + n * HOUR, "/") for day in (0, 2) for n in range(1, 11)]
    )
    assert backfill_and_count_by_day("outer", adjacent_day_rows) == [20, 20]
    late_row = (-1, T + DAY + 1, make_request_line(T + DAY - HOUR, "/late"))
    middle_day_rows = [late_row, *requests((DAY + HOUR, "/"), (2 * DAY - 3000, "/"))]
    assert backfill_and_count_by_day("middle", middle_day_rows) == [20, 2, 20]
    assert backfill_and_count_by_day("spill", requests((4 * DAY - 3000, "/"))) == [
        20,
        2,
        20,
        2,
    ]
    assert (
        backfill_and_count_by_day(
            "whole", requests(*[(4 * DAY + n * HOUR, "/") for n in (1, 2)])
        )[-1]
        == 4
    )


def test_rerun_after_log_append_updates_partitions_of_outlier_timestamps(
    spark, tmp_path
):
    outlier_rows = [(n, T, make_request_line(n * HOUR, "/")) for n in range(2)]
    for size in (1, 2):
        source = write_tables(tmp_path / str(size), req_log=outlier_rows[:size])
        assert hot_pages_backfill(spark, source, tmp_path).count() == 2 * size


def test_only_selected_and_malformed_lines_are_materialized(spark, tmp_path):
    source = write_tables(
        tmp_path / "in", req_log=[*requests((0, "/a"), (DAY, "/b")), (1, T, "junk")]
    )
    parsed_df = parse_requests(read_table(spark, source, "req_log"))
    selected_df = quarantine_and_select(
        parsed_df, str(tmp_path), parsed_df["timest"] >= T + DAY, "timest"
    )
    assert collect_sorted_rows(
        spark.read.parquet(*selected_df.inputFiles()).select("msg_id")
    ) == [(1,), (DAY,)]


def test_visits_split_at_exact_session_gap_and_rerun_overwrites_them(spark, tmp_path):
    rows = [
        view(1, -1, 7, None),
        view(2, 998, 7, "/a"),
        view(3, 998, 7, "/b"),
        view(4, 1998, 7),
    ]
    source = write_tables(tmp_path / "in", requests=[*rows, rows[1], view(5, 0, None)])
    assert visit_sessions(spark, source, tmp_path, gap_ms=999).count() == 3
    assert collect_sorted_rows(
        visit_sessions(spark, source, tmp_path, gap_ms=1000).drop("event_day")
    ) == [
        (7, T - 1, T + 998, 3, 2, None, "/b"),
        (7, T + 1998, T + 1998, 1, 1, "/", "/"),
    ]
    assert visit_sessions(spark, source, tmp_path).count() == 1


def load(base_dir, name: str, *msg_ids: int, day: int = 14):
    path = (
        base_dir / "requests.parquet" / f"arrival_day=2020-09-{day}" / f"{name}.parquet"
    )
    write_rows(
        path,
        "requests",
        [view(n, (day - 14) * DAY + n, None, f"/{n % 2}") for n in msg_ids],
    )
    return base_dir


def collect_compacted_report(spark, base_dir, **options) -> list[tuple]:
    report_df = request_table_compaction(spark, base_dir, **options)
    columns = (
        "arrival_day",
        "rows_before",
        "rows_after",
        "files_before",
        "files_after",
    )
    return [row[1:] for row in collect_sorted_rows(report_df.select(*columns))]


def test_compaction_merges_files_deduplicates_and_is_idempotent(spark, tmp_path):
    for name, msg_ids in (("a", (1, 2)), ("b", (2, 3)), ("c", (3,))):
        load(tmp_path, name, *msg_ids)
    load(load(tmp_path, "replayed", 5, 5, day=15), "compact", 6, day=16)
    assert collect_compacted_report(spark, tmp_path) == [
        (5, 3, 3, 1),
        (2, 1, 1, 1),
        (1, 1, 1, 1),
    ]
    paths_before_rerun = set(tmp_path.rglob("*"))
    assert collect_compacted_report(spark, tmp_path) == [
        (3, 3, 1, 1),
        (1, 1, 1, 1),
        (1, 1, 1, 1),
    ]
    assert set(tmp_path.rglob("*")) == paths_before_rerun
    assert read_history(spark, tmp_path, "requests", "timest").count() == 5
    table = LoadedTable(spark, tmp_path / "requests.parquet", schemas.REQUESTS_SCHEMA)
    assert len(table.superseded_files()) == 4


def test_compaction_splits_large_partition_by_target_file_size(spark, tmp_path):
    for part in range(8):
        load(tmp_path, str(part), *range(500 * part, 500 * part + 500))
    total_mb = sum(file.stat().st_size for file in tmp_path.rglob("?.parquet")) / 2**20
    assert collect_compacted_report(spark, tmp_path, file_mb=total_mb / 2.5) == [
        (4000, 4000, 8, 3)
    ]


def test_compaction_recovers_from_failure_and_preserves_concurrent_loads(
    spark, tmp_path, monkeypatch
):
    for day in (14, 15):
        load(load(tmp_path, "a", day, day=day), "b", day, day + 10, day=day)
    original_write = Journal.write

    def load_and_fail(journal, *args):
        load(tmp_path, "meanwhile", 14, 99)
        original_write(journal, *args)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "write", load_and_fail)
        collect_compacted_report(spark, tmp_path)
    assert collect_compacted_report(spark, tmp_path) == [(4, 3, 2, 1), (3, 2, 2, 1)]
