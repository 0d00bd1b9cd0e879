"""Test operators against row-by-row Python reference implementations."""

from collections import defaultdict
from functools import partial
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from logwarden import settings, sql_parts
from logwarden.operators import graphs
from logwarden.operators.cooldown import apply_cooldown
from logwarden.operators.graphs import (
    connected_components,
    find_nearest_sources,
    page_rank,
)
from logwarden.operators.runs import FailRuns
from logwarden.plans.rule_alerts import dynamic_rule_arrival_replay
from logwarden.plans.rule_log import rule_fanout, rule_version_load
from logwarden.plans.traffic import page_importance
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
    create_session,
    measure_shuffle_bytes,
    load_reference_sql,
)


@pytest.mark.parametrize("wait", [1000, 120_000, 3_600_000])
def test_cooldown_matches_reference_over_many_hours(spark, wait):
    rng = Random(4)
    times_by_user = {
        1: [rng.randrange(-7_200_000, 14_400_000) for _ in range(3000)],
        2: [40_000 * step for step in range(400)],
        3: [60_000 * rng.randrange(2000) for _ in range(300)],
    }
    warnings = [
        (msg_id, user, f"ip{msg_id}", time)
        for user, user_times in times_by_user.items()
        for msg_id, time in enumerate(user_times)
    ]
    notifications = []
    for _, user, ip, time in sorted(warnings, key=lambda row: (row[1], row[3], row[0])):
        if (
            notifications
            and notifications[-1][0] == user
            and time < notifications[-1][1] + wait
        ):
            notifications[-1][3] += 1
        else:
            notifications.append([user, time, ip, 0])
    schema = "msg_id bigint, user_id bigint, fail_ip string, last_fail_time bigint"
    result_df = apply_cooldown(spark.createDataFrame(warnings, schema), wait)
    assert collect_sorted_rows(result_df) == [
        tuple(notification) for notification in notifications
    ]


def test_cooldown_avoids_python_udf_for_short_warning_sequences(spark):
    warnings = [
        (n, 1, f"ip{n}", time) for n, time in enumerate([0, 600, 999, 1999, 1999])
    ]
    schema = "msg_id bigint, user_id bigint, fail_ip string, last_fail_time bigint"
    result_df = apply_cooldown(spark.createDataFrame(warnings, schema), 1000)
    assert collect_sorted_rows(result_df) == [(1, 0, "ip0", 2), (1, 1999, "ip3", 1)]
    assert "Arrow" not in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("session", ["spark", "slicing"])
def test_fail_runs_count_duplicates_end_on_null_status_and_allow_null_keys(
    request, session
):
    statuses = ["fail", "fail", None, "fail", ""]
    attempts = [
        (None, n, n, status, f"ip{n}" if n else None)
        for n, status in enumerate(statuses)
    ]
    schema = (
        "user_id bigint, msg_id bigint, event_time bigint, event_type string, ip string"
    )
    logins_df = request.getfixturevalue(session).createDataFrame(
        [(*row, n) for n, row in enumerate(attempts * 40)], f"{schema}, row_no bigint"
    )
    runs = FailRuns.of(logins_df, ["user_id"], note={"ip": col("ip")})
    ended_runs_df = runs.marked(col("ends_run")).select("user_id", "run.*", "fails")
    assert collect_sorted_rows(ended_runs_df) == [
        (None, 0, None, 80),
        (None, 3, "ip3", 40),
    ]


def test_nearest_source_search_prunes_edges_as_it_iterates(spark, monkeypatch):
    row_counts, original_counted = [], graphs._counted

    def record_row_count(df):
        materialized_df, row_count = original_counted(df)
        row_counts.append(row_count)
        return materialized_df, row_count

    monkeypatch.setattr(graphs, "_counted", record_row_count)
    chain = [(via + end, via) for via in range(5) for end in (0, 1)]
    edges_df = spark.createDataFrame(
        chain + [(n, 100 + n) for n in range(6)], "node long, via long"
    )
    assert find_nearest_sources(edges_df, spark.range(1).toDF("node")).count() == 6
    assert (
        row_counts[0] == len(chain)
        and len(row_counts) > 2
        and row_counts == sorted(set(row_counts), reverse=True)
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = Random(5).sample(range(300), 300)
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    edges_df = spark.createDataFrame(
        [*pairwise(chain), *star, (-1, -2), (-2, -1)], "a long, b long"
    )
    members = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        {-1, -2},
        set(chain),
        set(range(1000, 1100)),
    ]


def test_search_picks_nearest_source_and_breaks_ties_by_smallest_id(spark):
    node_pairs = ["az", "zm", "mn", "nb", "bo", "op", "pq", "xy"]
    edges = [(node, via) for via, nodes in enumerate(node_pairs) for node in nodes]
    sources_df = spark.createDataFrame([("a",), ("b",), ("lone",)], "node string")
    reachable_df = find_nearest_sources(
        spark.createDataFrame(edges, "node string, via long"), sources_df
    )
    assert collect_sorted_rows(reachable_df) == [
        ("a", 0, "a"),
        ("b", 0, "b"),
        ("lone", 0, "lone"),
        ("m", 2, "a"),
        ("n", 1, "b"),
        ("o", 1, "b"),
        ("p", 2, "b"),
        ("q", 3, "b"),
        ("z", 1, "a"),
    ]


def compute_exact_page_rank(nodes: list, edges: list[tuple]) -> dict:
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, np.ones(len(nodes))
    )
    return dict(zip(nodes, scores / scores.sum()))


def test_page_rank_converges_on_chain_ending_in_cycle(spark):
    edges = [(n, n + 1, 1) for n in range(30)] + [(30, 29, 1), (3, 31, 2)]
    scores_df = page_rank(
        spark.range(34).toDF("node"),
        spark.createDataFrame(edges, ["src", "dst", "weight"]),
    )
    expected = compute_exact_page_rank(list(range(34)), edges)
    assert dict(scores_df.collect()) == pytest.approx(expected, rel=1e-3)


def test_page_rank_handles_high_in_and_out_degree_nodes_across_blocks(slicing):
    edges = [(0, n, n % 3 + 1) for n in range(1, 90)] + [
        (n, 1, 1) for n in range(2, 70)
    ]
    edges += [(1, 0, 5)] + [(n, 7 * n % 90 + 2, 2) for n in range(2, 50)]
    scores_df = page_rank(
        slicing.range(95).selectExpr("CAST(id AS INT) AS node"),
        slicing.createDataFrame(edges, ["src", "dst", "weight"]),
    )
    expected = compute_exact_page_rank(list(range(95)), edges)
    assert dict(scores_df.collect()) == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize("edges", [[], [("a", "b", 1)]])
def test_page_rank_handles_blocks_without_nodes_or_edges(slicing, edges):
    unmatched_edges = [(None, "a", 1), ("unknown", "c", 1)] if edges else []
    scores_df = page_rank(
        slicing.createDataFrame(zip("abcde"), ["node"]),
        slicing.createDataFrame(
            edges + unmatched_edges, "src string, dst string, weight bigint"
        ),
    )
    assert dict(scores_df.collect()) == pytest.approx(
        compute_exact_page_rank(list("abcde"), edges), rel=1e-3
    )


def test_additional_page_rank_iterations_do_not_shuffle_edges(spark):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    nodes_df = session.range(300).toDF("node")
    edges_df = session.range(300 * 300).selectExpr(
        "id DIV 300 AS src", "id % 300 AS dst", "pmod(hash(id), 1000) + 1 AS weight"
    )
    loose_tolerance_bytes, tight_tolerance_bytes = (
        sum(
            measure_shuffle_bytes(
                session, partial(page_rank, nodes_df, edges_df, tolerance=tolerance)
            )
        )
        for tolerance in (1, 1e-3)
    )
    assert 0 < tight_tolerance_bytes - loose_tolerance_bytes < 4 * edges_df.count()


def test_page_importance_matches_exact_page_rank_of_page_transitions(
    spark, awkward_tables
):
    views_sql = f"""
        FROM {sql_parts.PAGE_VIEWS} WHERE user_id IS NOT NULL ORDER BY user_id, timest, msg_id"""
    rows = (
        connect_duckdb(awkward_tables)
        .execute(f"SELECT user_id, timest, url {views_sql}")
        .fetchall()
    )
    transition_counts = defaultdict(int)
    inbound_counts = {url: 0 for _, _, url in rows}
    for (user, time, url), (next_user, next_time, next_url) in zip(rows, rows[1:]):
        if user == next_user and url != next_url and next_time - time < 1_800_000:
            transition_counts[url, next_url] += 1
            inbound_counts[next_url] += 1
    expected = compute_exact_page_rank(
        list(inbound_counts),
        [(*edge, count) for edge, count in transition_counts.items()],
    )

    session = create_session(spark, {settings.MIN_SLICE_ROWS.name: 20})
    result = page_importance(session, awkward_tables).collect()
    assert {row.url: row.moves_in for row in result} == inbound_counts
    assert {row.url: row.score for row in result} == pytest.approx(expected, rel=1e-3)
    assert sum(row.score for row in result) == pytest.approx(1)


@pytest.mark.parametrize("job", [rule_fanout, rule_version_load])
@pytest.mark.parametrize("broadcast_limit", [0, 100_000])
def test_rule_jobs_match_sql_above_inline_rule_limit(
    spark, awkward_tables, job, broadcast_limit
):
    conf = {
        settings.MAX_INLINE_RULES.name: 1,
        settings.MAX_BROADCAST_RULES.name: broadcast_limit,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    result_df = job(create_session(spark, conf), awkward_tables)
    assert_matches_sql(result_df, load_reference_sql(job), awkward_tables)


def compute_reference_alerts(
    logins: list[tuple], rule_versions: list[tuple]
) -> set[tuple]:
    runs = defaultdict(list)
    timers = set()
    alerts = set()
    watermark = float("-inf")

    def fire_expired_timers(cutoff: float) -> None:
        for deadline, key in [timer for timer in timers if timer[0] <= cutoff]:
            timers.remove((deadline, key))
            if runs[key]:
                (rule_id, max_failures, user, first_fail_time), (*_, last_fail_time) = (
                    runs[key][0],
                    runs[key][-1],
                )
                if len(runs[key]) > max_failures:
                    alerts.add(
                        (
                            rule_id,
                            key,
                            deadline,
                            user,
                            first_fail_time,
                            last_fail_time,
                            len(runs[key]),
                        )
                    )

    for arrived_at, user, ip, status, time in logins:
        fields = {"userId": user, "ip": ip, "eventType": status, "eventTime": time}
        for (
            rule_id,
            grouping_keys,
            duration_s,
            max_failures,
            valid_from,
            valid_to,
        ) in rule_versions:
            if arrived_at < valid_from or (
                valid_to is not None and arrived_at >= valid_to
            ):
                continue
            key = (
                "{" + ";".join(f"{name}={fields[name]}" for name in grouping_keys) + "}"
            )
            if status != "fail":
                runs[key] = []
                continue
            if not runs[key]:
                timers.add((time + 1000 * duration_s, key))
            runs[key].append((rule_id, max_failures, user, time))
        watermark = max(watermark, time - 5000)
        fire_expired_timers(watermark)
    fire_expired_timers(float("inf"))
    return alerts


@pytest.mark.parametrize(
    ("session", "tables"), [("spark", "sample_tables"), ("slicing", "awkward_tables")]
)
def test_arrival_replay_matches_row_by_row_reference(request, session, tables):
    input_dir = request.getfixturevalue(tables)
    connection = connect_duckdb(input_dir)
    logins = connection.execute(f"""
        SELECT epoch_us(arrived_at), user_id, ip, event_type, event_time
        FROM {sql_parts.READABLE_LOGINS} ORDER BY arrived_at, msg_id""").fetchall()
    versions = connection.execute(
        f"""
        SELECT rule_id, grouping_keys, duration_s, max_times,
            epoch_us(valid_from), epoch_us(valid_to)
        FROM {sql_parts.rule_versions(sql_parts.READABLE_RULES)} ORDER BY rule_id"""
    ).fetchall()
    result_df = dynamic_rule_arrival_replay(request.getfixturevalue(session), input_dir)
    assert collect_sorted_rows(result_df.drop("msg")) == sorted(
        compute_reference_alerts(logins, versions)
    )
