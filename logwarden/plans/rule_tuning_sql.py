"""Plain SQL implementations of the rule tuning reports."""

from logwarden.sql_parts import (
    FINAL_RULES,
    LABELS,
    IS_CURRENT_VERSION,
    TIMED_LOGINS,
    key_by_rule,
    own_deadline_alerts,
    rule_runs,
    runs,
)


def _explode_candidates(relation: str) -> str:
    return f"""(
    SELECT *, unnest([1, 2, 5, 10]) AS max_times
    FROM (SELECT *, unnest([10, 30, 60, 300])::BIGINT AS duration_s FROM {relation}))"""


def _candidate_alerts(*keys: str) -> str:
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    logins = f"(SELECT * FROM {TIMED_LOGINS} WHERE {keys_not_null})"
    return own_deadline_alerts(_explode_candidates(runs(logins, ", ".join(keys))))


RULE_THRESHOLD_SWEEP = " UNION ALL ".join(
    f"""
    SELECT key_names, duration_s, max_times, count(fire_time) AS n_alerts,
        count(DISTINCT ({", ".join(keys)})) FILTER (fire_time IS NOT NULL) AS n_groups
    FROM {_explode_candidates(f"(SELECT '{key_names}' AS key_names)")}
        LEFT JOIN {_candidate_alerts(*keys)} USING (duration_s, max_times)
    GROUP BY ALL"""
    for key_names, keys in (
        ("userId", ["user_id"]),
        ("ip", ["ip"]),
        ("userId#ip", ["user_id", "ip"]),
    )
)

RULE_TUNING = f"""
WITH caught AS (
    SELECT DISTINCT ip, duration_s, max_times, true AS hit FROM {_candidate_alerts("ip")}),
judged AS (
    SELECT * FROM {_explode_candidates(LABELS)} LEFT JOIN caught USING (ip, duration_s, max_times))
SELECT *, row_number() OVER (ORDER BY f1 DESC, duration_s, max_times) = 1 AS is_best
FROM (
    SELECT duration_s, max_times,
        count(*) FILTER (hit AND label = 1) AS true_pos,
        count(*) FILTER (hit AND label = 0) AS false_pos,
        count(*) FILTER (hit IS NULL AND label = 1) AS false_neg,
        coalesce(2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0), 0) AS f1
    FROM {_explode_candidates("(SELECT 1)")} LEFT JOIN judged USING (duration_s, max_times)
    GROUP BY duration_s, max_times)"""

RULE_REDUNDANCY = f"""
WITH caught AS (
    SELECT rule_id, coalesce(list(DISTINCT user_id) FILTER (user_id IS NOT NULL), []) AS users
    FROM {FINAL_RULES}
        LEFT JOIN {own_deadline_alerts(rule_runs(key_by_rule(TIMED_LOGINS, IS_CURRENT_VERSION)))} USING (rule_id)
    GROUP BY rule_id)
SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, len(a.users) AS users_a, len(b.users) AS users_b,
    len(list_intersect(a.users, b.users)) AS users_both,
    users_both / nullif(users_a + users_b - users_both, 0) AS overlap
FROM caught a JOIN caught b ON a.rule_id < b.rule_id"""
