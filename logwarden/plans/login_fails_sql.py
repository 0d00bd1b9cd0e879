"""SQL implementations of the failed login reports."""

from logwarden.sql_parts import (
    READABLE_LOGINS,
    TIMED_LOGINS,
    USER_LOGINS,
    floor_to,
    own_deadline_alerts,
    runs,
    status_sequences,
    utc_date,
)

LOGIN_FAIL_BACKFILL = f"""
SELECT msg_id, user_id, ip AS fail_ip, first_time AS first_fail_time, event_time AS last_fail_time,
    {utc_date("event_time")} AS event_day
FROM {status_sequences(READABLE_LOGINS)}"""

FAIL_SEQUENCES_ARRIVAL_ORDER = f"""
SELECT msg_id, user_id, arrived_at, ip AS fail_ip, event_time AS last_fail_time
FROM {status_sequences("logins", time="epoch_us(arrived_at)", within=30000000)}
WHERE user_id IS NOT NULL"""

FAIL_SEQUENCES_BY_ADDRESS = f"""
SELECT ip, msg_id, first_time AS first_fail_time, event_time AS last_fail_time,
    list_unique(users)::INT AS n_users
FROM {status_sequences(TIMED_LOGINS, ["fail"] * 5, key="ip")} WHERE ip IS NOT NULL"""

FAIL_RUNS = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY first_place) AS run_no,
    first_fail_time, times[-1] AS last_fail_time, len(times) AS n_fails, n_addresses,
    end_time IS NULL AS is_open, ended_by
FROM {runs(USER_LOGINS, "user_id")}"""

DETECTOR_COMPARISON = f"""
WITH ruled AS (SELECT *, 30 AS duration_s, 2 AS max_times FROM {runs(USER_LOGINS, "user_id")}),
by_pattern AS (SELECT user_id, count(*) AS n FROM {status_sequences(USER_LOGINS)} GROUP BY user_id),
by_rule AS (SELECT user_id, count(*) AS n FROM {own_deadline_alerts("ruled")} GROUP BY user_id)
SELECT user_id, coalesce(p.n, 0) AS n_pattern, coalesce(r.n, 0) AS n_rule,
    CASE WHEN r.n IS NULL THEN 'pattern_only' WHEN p.n IS NULL THEN 'rule_only' ELSE 'both' END
        AS caught_by
FROM by_pattern p FULL JOIN by_rule r USING (user_id)"""

LOGIN_FAIL_SHARE = f"""
SELECT *, n_fails / n_logins AS fail_share,
    sum(n_fails) OVER hour_before / sum(n_logins) OVER hour_before AS prior_share
FROM (
    SELECT {floor_to("event_time", 60000)} AS minute_start,
        count(*) AS n_logins,
        count(*) FILTER (event_type = 'fail') AS n_fails,
        count(DISTINCT user_id) FILTER (event_type = 'fail') AS n_failing_users
    FROM {TIMED_LOGINS} GROUP BY minute_start)
WINDOW hour_before AS (ORDER BY minute_start RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING)"""
