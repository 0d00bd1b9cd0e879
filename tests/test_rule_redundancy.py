"""Rules with the same keys share failure runs but not thresholds. All logins are synthetic."""

from random import Random

import pytest

from logwarden import settings
from logwarden.plans.rule_tuning import rule_redundancy
from tests.support import MIDNIGHT as T
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    create_session,
    load_reference_sql,
    collect_stage_metrics,
    write_tables,
)


def rules(*specs: tuple) -> list[tuple]:
    """Build an "add" rule change for each (key names, duration, max allowed failures) tuple."""
    return [(n, T, n, "add", *spec) for n, spec in enumerate(specs, 1)]


def test_logins_are_shuffled_once_per_applicable_key_list(spark, tmp_path):
    logins = [
        (n, T, n % 99, "10.0.0.1", ["fail", "success"][n % 2], T + n)
        for n in range(1000)
    ]
    changes = rules(
        *[(["userId"], 10 * n, n) for n in range(4)], (["ip", "eventType"], 10, 1)
    )
    source = write_tables(tmp_path, logins=logins, rule_changes=changes)
    stages = collect_stage_metrics(
        spark, lambda: rule_redundancy(spark, source).collect()
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) == 1500


@pytest.mark.parametrize(
    "options",
    [
        {},
        {settings.MIN_SLICE_ROWS.name: 1},
        {settings.MAX_INLINE_RULES.name: 1},
        {settings.MAX_INLINE_RULES.name: 1, settings.MAX_BROADCAST_RULES.name: 0},
    ],
)
def test_rules_sharing_runs_apply_their_own_thresholds(spark, tmp_path, options):
    rng = Random(2)
    field_values = (
        [None, *range(25)],
        [None, "", "a", "b;eventType=c"],
        [None, "failed"] + ["fail"] * 5,
    )
    logins = [
        (n, T, *map(rng.choice, field_values), T + 1000 * rng.randrange(200))
        for n in range(600)
    ]
    logins += [*logins[:60], (-1, T, 1, "a", "success", None)]
    changes = rules(
        *[
            (keys, *thresholds)
            for keys in (["userId"], ["ip"], ["eventType", "userId"], [])
            for thresholds in ((0, 0), (1, 2), (40, 1), (10, 3), (10, 3))
        ]
    )
    source = write_tables(tmp_path, logins=logins, rule_changes=changes * 2)
    session = create_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, **options}
    )
    pairs_df = rule_redundancy(session, source)
    assert (
        assert_matches_sql(pairs_df, load_reference_sql(rule_redundancy), source) == 190
    )
    assert pairs_df.select("users_a").distinct().count() > 5


def test_short_rule_alerts_on_run_ending_before_longer_rule_deadline(spark, tmp_path):
    attempts = [(0, "fail"), (5000, "fail"), (5001, None)]
    logins = [
        (offset_ms, T, 7, None, status, T + offset_ms) for offset_ms, status in attempts
    ]
    changes = rules((["userId"], 60, 0), (["userId"], 5, 1))
    source = write_tables(tmp_path, logins=logins, rule_changes=changes)
    assert collect_sorted_rows(rule_redundancy(spark, source)) == [(1, 2, 0, 1, 0, 0.0)]
