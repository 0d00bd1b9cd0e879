"""Test that sketch-based jobs stay within their documented error bounds."""

from collections import Counter
from random import Random

import pytest

from logwarden import sql_parts
from logwarden.plans.estimates import (
    approx_accounts_per_address,
    approx_delay_quantiles,
    approx_page_visitors,
)
from logwarden.streaming.hot_pages import HEAVY_HITTER_COUNTERS, approx_hot_pages_stream
from tests.awkward_logs import generate_edge_case_logs
from tests.support import (
    MIDNIGHT,
    connect_duckdb,
    append_stream_files,
    make_request_line,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory):
    """Write the edge-case logs plus ten days of data with up to thousands of users per group."""
    rng, logs = Random(6), generate_edge_case_logs()
    for msg_id in range(10**6, 10**6 + 120_000):
        time = MIDNIGHT + int(864_000_000 * rng.random() ** 3)
        arrived_at = time + rng.paretovariate(0.7) % 10**7
        group_id = int(rng.paretovariate(0.8))
        user = rng.randrange(50_000)
        logs["requests"].append(
            (msg_id, arrived_at, time, "view", f"/{group_id}", "h", user)
        )
        logs["logins"].append(
            (msg_id, arrived_at, user, f"10.1.0.{group_id}", "fail", time)
        )
    return write_tables(tmp_path_factory.mktemp("crowded"), **logs)


def assert_estimates_close(pairs: list[tuple[int, int]]) -> None:
    errors = [(abs(estimate - exact), exact) for estimate, exact in pairs]
    assert sum(error <= max(2, 0.05 * exact) for error, exact in errors) >= 0.99 * len(
        errors
    )
    assert all(error <= max(5, 0.2 * exact) for error, exact in errors)
    assert max(exact for _, exact in errors) > 10_000


def test_daily_and_weekly_visitor_estimates_are_within_error_bounds(
    spark, crowded_tables
):
    day_sql = sql_parts.utc_date("timest")
    exact = {
        (grain, start, url): (n_rows, n_users)
        for grain in ("day", "week")
        for start, url, n_rows, n_users in connect_duckdb(crowded_tables)
        .execute(f"""
            SELECT date_trunc('{grain}', {day_sql})::DATE, url, count(*), count(DISTINCT user_id)
            FROM {sql_parts.PAGE_VIEWS} WHERE user_id IS NOT NULL GROUP BY ALL""")
        .fetchall()
    }
    result = approx_page_visitors(spark, crowded_tables).collect()
    assert sorted(row[:4] for row in result) == sorted(
        (*key, n) for key, (n, _) in exact.items()
    )
    assert_estimates_close([(row.approx_users, exact[row[:3]][1]) for row in result])


def test_accounts_per_address_estimates_are_within_error_bounds(spark, crowded_tables):
    windows_sql = sql_parts.explode_windows(
        sql_parts.USER_LOGINS, "event_time", 86_400_000, 21_600_000
    )
    counts = connect_duckdb(crowded_tables).execute(f"""
        SELECT window_end, ip, count(*), count(DISTINCT user_id)
        FROM {windows_sql} WHERE event_type = 'fail' AND ip IS NOT NULL GROUP BY ALL""")
    exact = {row[:3]: row[3] for row in counts.fetchall()}
    rows = approx_accounts_per_address(spark, crowded_tables).collect()
    result = {row[:3]: row.approx_users for row in rows}
    assert {key for key, n_users in exact.items() if n_users >= 15} <= result.keys()
    assert min(result.values()) >= 10
    assert_estimates_close([(estimate, exact[key]) for key, estimate in result.items()])


def test_delay_quantiles_are_within_rank_error_bound(spark, crowded_tables):
    arrival_sql = sql_parts.ARRIVAL_MS
    delays = {
        (log, day): sorted(values)
        for log, time_col in (("requests", "timest"), ("logins", "event_time"))
        for day, values in connect_duckdb(crowded_tables).execute(f"""
            SELECT {sql_parts.utc_date(arrival_sql)}, list({arrival_sql} - {time_col})
            FROM {log} WHERE {time_col} IS NOT NULL GROUP BY ALL""").fetchall()
    }
    result = approx_delay_quantiles(spark, crowded_tables).collect()
    assert len(result) == 4 * len(delays)
    for log, day, per_mille, n_rows, delay in result:
        assert n_rows == len(delays[log, day])
        ranks = [
            rank
            for rank, value in enumerate(delays[log, day], start=1)
            if value == delay
        ]
        assert (
            min(abs(rank - per_mille / 1000 * n_rows) for rank in ranks)
            <= 0.0005 * n_rows + 1
        )


def test_heavy_hitters_are_retained_when_batches_exceed_sketch_capacity(
    spark, tmp_path
):
    rng, exact_counts = Random(7), Counter()
    for batch in range(4):
        urls = [f"/flood/{batch}/{rng.randrange(450)}" for _ in range(5000)]
        urls += ["/steady"] * 56 + ["/light"] * 25 + [f"/burst/{batch}"] * 230
        exact_counts.update(urls)
        messages = [
            (0, MIDNIGHT, make_request_line(MIDNIGHT + n, url))
            for n, url in enumerate(urls)
        ]
        source = append_stream_files(
            tmp_path / "in", req_log=[*messages, (1, MIDNIGHT, None)]
        )
        result = approx_hot_pages_stream(spark, source, tmp_path / "out").collect()
    total = exact_counts.total()
    assert {row.url for row in result} >= {
        url for url in exact_counts if exact_counts[url] >= total / 100
    }
    for row in result:
        assert (row.hour_start, row.hour_total) == (MIDNIGHT, total)
        assert exact_counts[row.url] >= total / 200
        assert 0 <= exact_counts[row.url] - row.approx_cnt <= total / 400
    for version_dir in (tmp_path / "out" / "hour_summaries").glob("data-*"):
        assert spark.read.parquet(str(version_dir)).count() <= HEAVY_HITTER_COUNTERS + 1
