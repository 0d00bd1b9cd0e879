"""SQL implementations of the rule alert reports over the stored logins."""

from logwarden.sql_parts import (
    EFFECTIVE_AT_ARRIVAL,
    IS_CURRENT_VERSION,
    TIMED_LOGINS,
    deadline_alerts,
    key_by_rule,
    own_deadline_alerts,
    rule_runs,
)

DYNAMIC_RULE_BACKFILL = f"""
SELECT rule_id, group_key, fire_time, user_id, first_fail_time, last_fail_time, n_fails
FROM {deadline_alerts(key_by_rule(TIMED_LOGINS, EFFECTIVE_AT_ARRIVAL))}"""

RULE_ALERTS_PER_RUN = f"""
SELECT rule_id, group_key, first_fail_time, version_id, user_id, last_fail_time, n_fails, fire_time
FROM {own_deadline_alerts(rule_runs(key_by_rule(TIMED_LOGINS, EFFECTIVE_AT_ARRIVAL)))}"""

RULE_BACKTEST_ALERTS = f"""
SELECT rule_id, group_key, fire_time, user_id, first_fail_time, last_fail_time, n_fails,
    first_fail_time + 1000 * duration_s = fire_time AS own_deadline
FROM {deadline_alerts(key_by_rule(TIMED_LOGINS, IS_CURRENT_VERSION))}"""

RULE_ROLLING_FAIL_PEAKS = f"""
SELECT rule_id, group_key, min(event_time) AS first_breach_time, max(rolling) AS peak_count,
    first(event_time ORDER BY rolling DESC, event_time) AS peak_time, count(*) AS n_breaching
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY rule_id, group_key ORDER BY event_time
        RANGE BETWEEN 1000 * duration_s PRECEDING AND CURRENT ROW) AS rolling
    FROM {key_by_rule(TIMED_LOGINS, IS_CURRENT_VERSION)} WHERE event_type = 'fail')
WHERE rolling > max_times GROUP BY rule_id, group_key"""
