"""Evaluate the machine learning jobs on held-out data."""

import math
from collections import Counter

import pytest

from logwarden.functions.times import DAY, HOUR
from logwarden.plans.address_model import attack_address_model, attack_address_scores
from logwarden.plans.anomalies import login_anomaly_scores
from logwarden.plans.forecast import page_traffic_forecast
from tests.support import MIDNIGHT, connect_duckdb, collect_sorted_rows, write_tables


def compute_roc_auc(rows) -> float:
    positives, negatives = (
        [row.score for row in rows if row.label == label] for label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def test_saved_model_ranks_held_out_attackers_first(spark, sample_tables, tmp_path):
    rows = attack_address_model(spark, sample_tables, tmp_path).collect()
    addresses = connect_duckdb(sample_tables).execute(
        "SELECT DISTINCT ip FROM logins WHERE ip NOT NULL"
    )
    assert sorted((row.ip,) for row in rows) == sorted(addresses.fetchall())
    assert all(0 <= row.score <= 1 for row in rows)
    holdout_auc = compute_roc_auc([row for row in rows if row.role == "test"])
    assert holdout_auc >= 0.8
    assert spark.read.parquet(f"{tmp_path}/quality").first().auc == pytest.approx(
        holdout_auc
    )
    rescored_df = attack_address_scores(spark, sample_tables, f"{tmp_path}/model")
    assert dict(rescored_df.collect()) == pytest.approx(
        {row.ip: row.score for row in rows}
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    logins = [
        (
            100 * host + n,
            0,
            n % 3 or None,
            f"h{host}",
            "fail" if n < host else "success",
            None,
        )
        for host in range(20)
        for n in range(20)
    ]

    def train_and_score(flip: bool) -> dict:
        labels = [
            (n, 0, f"h{n}", int((n > 11) != (flip and n % 5 == 0))) for n in range(18)
        ]
        tables = write_tables(tmp_path / str(flip), logins=logins, ip_reviews=labels)
        rows = attack_address_model(spark, tables).collect()
        return {(row.ip, row.role): row.score for row in rows}

    baseline_scores = train_and_score(flip=False)
    assert Counter(role for _, role in baseline_scores) == {
        "train": 14,
        "test": 4,
        "unlabelled": 2,
    }
    assert train_and_score(flip=True) == pytest.approx(baseline_scores)


def test_score_falls_back_to_failure_rate_without_both_classes(
    spark, sample_tables, tmp_path
):
    attack_address_model(spark, sample_tables.with_name("sf0.001"), tmp_path)
    logins = [
        (1, 0, 1, "a", "fail", 0),
        (2, 0, 1, "a", None, 0),
        (3, 0, 1, "b", "success", 0),
    ]
    labels = [(5, 9, "a", None), (6, 2, "a", 1), (7, 1, "a", 0), (8, 0, "b", None)]
    tables = write_tables(tmp_path / "in", logins=logins, ip_reviews=labels)
    result_df = attack_address_model(spark, tables, tmp_path)
    assert collect_sorted_rows(result_df) == [
        ("a", "test", 1, 0.5),
        ("b", "unlabelled", None, 0.0),
    ]
    rescored_df = attack_address_scores(spark, tables, tmp_path / "model")
    assert collect_sorted_rows(rescored_df) == [("a", 0.5), ("b", 0.0)]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_previous_day_baseline(
    spark, sample_tables, tmp_path, size
):
    tables = sample_tables.with_name(size)
    hourly_sql = f"SELECT req_uri, timest // {HOUR} * {HOUR}, count(*) FROM requests GROUP BY ALL"
    counts = Counter(
        {
            row[:2]: row[2]
            for row in connect_duckdb(tables).execute(hourly_sql).fetchall()
        }
    )
    rows = page_traffic_forecast(spark, tables, tmp_path).collect()
    assert len(rows) == 240
    assert all(row.actual == counts[row[:2]] and row.forecast >= 0 for row in rows)
    forecast_error = sum(abs(row.actual - row.forecast) for row in rows)
    baseline_error = sum(
        abs(row.actual - counts[row.url, row.hour_start - DAY]) for row in rows
    )
    assert forecast_error <= baseline_error
    assert spark.read.parquet(f"{tmp_path}/errors").first()[2:] == (
        forecast_error,
        baseline_error,
    )


def test_forecast_learns_daily_seasonality_without_leaking_held_out_day(
    spark, tmp_path
):
    times = [MIDNIGHT + day * DAY + 9 * HOUR for day in range(6)] * 20
    times += [MIDNIGHT + 6 * DAY] * 50 + [MIDNIGHT + 99 * DAY, None]
    requests = [(n, 0, time, "view", "/", None, None) for n, time in enumerate(times)]
    rows = collect_sorted_rows(
        page_traffic_forecast(spark, write_tables(tmp_path, requests=requests))
    )
    assert rows == [
        ("/", MIDNIGHT + 6 * DAY + hour * HOUR, 50 * (hour == 0), 20.0 * (hour == 9))
        for hour in range(24)
    ]


def test_month_old_requests_affect_forecast(spark, tmp_path):
    def compute_forecasts(old_hourly_count: int) -> set[float]:
        hourly_count_by_day = dict.fromkeys(range(40), old_hourly_count) | {
            69: 9,
            70: 9,
        }
        hours = [
            24 * day + hour
            for day, n in hourly_count_by_day.items()
            for hour in [*range(24)] * n
        ]
        requests = [
            (n, 0, MIDNIGHT + offset * HOUR, "view", "/", None, None)
            for n, offset in enumerate(hours)
        ]
        tables = write_tables(tmp_path / str(old_hourly_count), requests=requests)
        return {row.forecast for row in page_traffic_forecast(spark, tables).collect()}

    assert (compute_forecasts(3), compute_forecasts(5)) == ({3}, {5})


def test_night_time_attack_from_a_new_address_scores_highest(spark, tmp_path):
    day_logins = [
        (1, "home", "success", MIDNIGHT + day * DAY + 9 * HOUR) for day in range(30)
    ]
    benign_failure = [(1, "home", "fail", MIDNIGHT + 9 * HOUR)]
    night_logins = [
        (2, "home", "success", MIDNIGHT + day * DAY + 2 * HOUR) for day in range(30)
    ]
    attack = [
        (1, "abroad", status, MIDNIGHT + 2 * HOUR)
        for status in ["fail"] * 50 + ["success"]
    ]
    logins = [
        (n, 0, *login)
        for n, login in enumerate(day_logins + benign_failure + night_logins + attack)
    ]
    rows = login_anomaly_scores(spark, write_tables(tmp_path, logins=logins)).collect()
    attack_scores, benign_scores = (
        [row.score for row in rows if row.ip == ip] for ip in ("abroad", "home")
    )
    assert min(attack_scores) > max(benign_scores)


def test_anomaly_scores_match_per_user_leave_one_out_reference(spark, awkward_tables):
    rows = login_anomaly_scores(spark, awkward_tables).collect()
    expected_ids_sql = (
        "SELECT msg_id FROM logins WHERE user_id IS NOT NULL AND event_time IS NOT NULL"
    )
    expected_ids = connect_duckdb(awkward_tables).execute(expected_ids_sql).fetchall()
    assert sorted(row[:1] for row in rows) == sorted(expected_ids)

    def get_time_of_day_bucket(login) -> int:
        return login.event_time % DAY // (4 * HOUR)

    for row in rows[::20]:
        other_logins = [
            other for other in rows if other.user_id == row.user_id and other is not row
        ]
        successes = [other for other in other_logins if other.event_type == "success"]
        n_same_outcome = sum(
            (other.event_type == "fail") == (row.event_type == "fail")
            for other in other_logins
        )
        probability = (n_same_outcome + 1) / (len(other_logins) + 2)
        n_same_bucket = sum(
            get_time_of_day_bucket(success) == get_time_of_day_bucket(row)
            for success in successes
        )
        probability *= (n_same_bucket + 1) / (len(successes) + 6)
        if row.ip is not None:
            probability *= (sum(success.ip == row.ip for success in successes) + 1) / (
                len(successes) + 2
            )
        assert row.score == pytest.approx(-math.log2(probability))
