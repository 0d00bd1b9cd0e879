"""Sessionization results and shuffle cost for typical and hot users. All requests are synthetic."""

from random import Random

import pytest

from logwarden.functions.times import HOUR, MINUTE
from logwarden.plans.visits import visit_sessions
from tests.support import MIDNIGHT as T
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    create_session,
    load_reference_sql,
    collect_stage_metrics,
    write_tables,
)


def view(
    msg_id: int | None, offset_ms: int | None, user: int | None, url: str | None
) -> tuple:
    return (
        msg_id,
        T,
        None if offset_ms is None else T + offset_ms,
        "view",
        url,
        "10.0.0.1",
        user,
    )


def make_background_requests() -> list[tuple]:
    """Generate one visit of 20 requests for each of 1,000 users."""
    rng = Random(1)
    return [
        view(100 + n, n // 1000 * 2 * MINUTE, 100 + n % 1000, f"/{rng.randrange(50)}")
        for n in range(20_000)
    ]


def test_typical_user_requests_are_shuffled_once(spark, tmp_path):
    source = write_tables(tmp_path, requests=make_background_requests())
    stages = collect_stage_metrics(spark, lambda: visit_sessions(spark, source))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.2 * len(
        make_background_requests()
    )


@pytest.mark.parametrize("spread", ["over_time", "at_one_instant", "as_copies"])
def test_hot_user_requests_are_excluded_from_shuffle_by_user(spark, tmp_path, spread):
    hot_user_requests = {
        "over_time": [
            view(-n, n * MINUTE + n // 100 * HOUR, 7, f"/{n % 9}") for n in range(5000)
        ],
        "at_one_instant": [view(-n, 0, 7, f"/{n % 9}") for n in range(5000)],
        "as_copies": [view(0, 0, 7, "/")] * 5000,
    }[spread]
    source = write_tables(
        tmp_path, requests=make_background_requests() + hot_user_requests
    )
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    visit_dfs = []
    stages = collect_stage_metrics(
        session, lambda: visit_dfs.append(visit_sessions(session, source))
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) == len(
        make_background_requests()
    )
    assert_matches_sql(visit_dfs[0], load_reference_sql(visit_sessions), source)


@pytest.mark.parametrize("among_others", [False, True])
def test_nulls_and_duplicate_ids_are_counted_consistently_for_any_user(
    spark, tmp_path, among_others
):
    edge_case_rows = [
        view(1, 0, 7, None),
        view(1, 0, 7, ""),
        view(1, 5, 7, ""),
        view(None, 5, 7, "/a"),
        view(None, HOUR, 7, None),
        view(2, None, 7, "/no-time"),
        view(3, 0, None, "/no-user"),
    ]
    source = write_tables(
        tmp_path,
        requests=edge_case_rows * 2
        + (make_background_requests() if among_others else []),
    )
    assert collect_sorted_rows(
        visit_sessions(spark, source).filter("user_id = 7").drop("event_day")
    ) == [
        (7, T, T + 5, 4, 2, None, ""),
        (7, T + HOUR, T + HOUR, 1, 0, None, None),
    ]
