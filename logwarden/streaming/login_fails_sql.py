"""Reference SQL for the final results of the streaming login jobs."""

from logwarden.sql_parts import (
    ON_TIME_LOGINS,
    READABLE_REQUESTS,
    runs,
    status_sequences,
)

LOGIN_FAIL_JOB = f"""
SELECT msg_id, user_id, ip AS fail_ip, event_time AS last_fail_time, '登陆失败次数过多' AS msg,
    'logfail' || user_id AS flag_key, event_time + 120000 AS expire_time
FROM {status_sequences(ON_TIME_LOGINS)}"""

FAILS_THEN_SUCCESS_STREAM = f"""
SELECT msg_id, user_id, ip AS success_ip, event_time AS success_time, first_time AS first_fail_time,
    list_unique(ips) = 1 AS same_ip
FROM {status_sequences(ON_TIME_LOGINS, ["fail", "fail", "fail", "success"])}"""

OPEN_FAIL_RUNS_STREAM = f"""
WITH login AS {ON_TIME_LOGINS}
SELECT user_id, len(times) AS n_fails, first_fail_time, times[-1] AS last_fail_time, last_ip
FROM {runs("login", "user_id")} JOIN (
    SELECT user_id, last(ip ORDER BY event_time, msg_id) AS last_ip FROM login GROUP BY user_id
) USING (user_id)
WHERE end_time IS NULL"""

FLAGGED_REQUESTS_STREAM = f"""
SELECT r.msg_id, a.user_id, timest, url AS req_uri, max(event_time) AS alert_time
FROM {READABLE_REQUESTS} r JOIN {status_sequences(ON_TIME_LOGINS)} a
    ON a.user_id = r.user_id AND event_time <= timest AND timest < event_time + 120000
WHERE r.arrival_ms - 5000 <= timest GROUP BY ALL"""
