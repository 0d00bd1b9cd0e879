"""SQL reference queries for the flag jobs."""

from logwarden.sql_parts import (
    ARRIVAL_MS,
    READABLE_LOGINS,
    USER_LOGINS,
    floor_to,
    status_sequences,
)

_ALERTS = (
    f"(SELECT user_id, msg_id, ip, event_time FROM {status_sequences(USER_LOGINS)})"
)

FAIL_FLAG_STORE_UPSERT = f"""
WITH flags AS (
    SELECT 'logfail' || user_id AS store_key, 'yes' AS store_value,
        max(event_time) + 120000 AS expire_time
    FROM {status_sequences(READABLE_LOGINS)} GROUP BY user_id)
SELECT * FROM flags UNION ALL SELECT * FROM kv_store ANTI JOIN flags USING (store_key)"""

STORE_EXPIRY_SWEEP = f"""
SELECT store_key, store_value,
    coalesce(expire_time, IF(store_key SIMILAR TO 'logfail-?[0-9]+', now_ms + 120000, NULL))
        AS expire_time
FROM (SELECT *, (SELECT min({ARRIVAL_MS}) FROM login_log) AS now_ms FROM kv_store) entry
WHERE coalesce(entry.expire_time > now_ms, true)"""

FAIL_ALERTS_WITH_COOLDOWN = f"""
WITH RECURSIVE alert AS {_ALERTS},
notice(user_id, notice_time) AS (
    SELECT user_id, min(event_time) FROM alert GROUP BY user_id
    UNION ALL
    SELECT user_id, min(event_time) FROM notice JOIN alert USING (user_id)
    WHERE event_time >= notice_time + 120000 GROUP BY user_id)
SELECT alert.user_id, notice_time, first(ip ORDER BY event_time, msg_id) AS fail_ip,
    count(*) - 1 AS n_held
FROM alert ASOF JOIN notice ON alert.user_id = notice.user_id AND event_time >= notice_time
GROUP BY ALL"""

FLAG_PERIODS = f"""
WITH alert AS {_ALERTS},
period AS (
    SELECT user_id, event_time AS start_time FROM alert
    QUALIFY coalesce(
        event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) >= 120000,
        true))
SELECT alert.user_id, start_time, max(event_time) + 120000 AS expire_time, count(*) AS n_alerts
FROM alert ASOF JOIN period ON alert.user_id = period.user_id AND event_time >= start_time
GROUP BY ALL"""

ACTIVE_FLAGS = f"""
SELECT as_of, 'logfail' || user_id AS flag_key, max(event_time) + 120000 - as_of AS ttl_ms
FROM (
    SELECT *, {floor_to("event_time", 60000)} + unnest([0, 60000, 120000]) AS as_of FROM {_ALERTS})
WHERE as_of - 120000 < event_time AND event_time <= as_of GROUP BY as_of, user_id"""

LOGINS_WHILE_FLAGGED = f"""
WITH alert AS {_ALERTS},
blocked AS (
    SELECT login.* FROM {USER_LOGINS} login SEMI JOIN alert
    ON login.user_id = alert.user_id
        AND alert.event_time < login.event_time AND login.event_time < alert.event_time + 120000)
SELECT user_id, n_alerts,
    count(msg_id) AS n_blocked,
    count(*) FILTER (event_type = 'fail') AS n_blocked_fails,
    count(*) FILTER (event_type = 'success') AS n_blocked_successes
FROM (SELECT user_id, count(*) AS n_alerts FROM alert GROUP BY user_id)
    LEFT JOIN blocked USING (user_id)
GROUP BY ALL"""
