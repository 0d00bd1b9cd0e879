"""Reference SQL for the final contents of the streaming ingestion tables."""

from logwarden.sql_parts import READABLE_LOGINS, READABLE_REQUESTS, utc_date

REQUEST_LOG_LOAD = f"""
SELECT msg_id, timest, event, url AS req_uri, ip, user_id,
    timezone('UTC', epoch_ms(timest)) AS ts, {utc_date("timest")} AS event_day
FROM {READABLE_REQUESTS}"""

LOGIN_LOG_LOAD = f"""
SELECT msg_id, user_id, ip, event_type, event_time,
    timezone('UTC', epoch_ms(event_time)) AS ts, {utc_date("event_time")} AS event_day
FROM {READABLE_LOGINS}"""

LOGIN_DEDUP_STREAM = """
SELECT msg_id, arrived_at, user_id, ip, event_type, event_time FROM logins
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, ip, event_type, event_time, IF(event_time IS NULL, msg_id, NULL)
    ORDER BY arrived_at, msg_id)"""
