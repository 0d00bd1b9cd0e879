"""Plain SQL implementation of visit sessionization."""

from logwarden.sql_parts import utc_date

VISIT_SESSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(timest - lag(timest) OVER own >= 1800000, true) AS opens
    FROM (SELECT DISTINCT * FROM requests WHERE user_id IS NOT NULL AND timest IS NOT NULL)
    WINDOW own AS (PARTITION BY user_id ORDER BY timest, msg_id)
), started AS (
    SELECT *, max(timest) FILTER (opens) OVER (PARTITION BY user_id ORDER BY timest) AS start_time
    FROM marked
)
SELECT user_id, start_time, max(timest) AS end_time, count(*) AS n_requests,
    count(DISTINCT req_uri) AS n_pages,
    first(req_uri ORDER BY timest, msg_id) AS entry_uri,
    last(req_uri ORDER BY timest, msg_id) AS exit_uri,
    {utc_date("start_time")} AS event_day
FROM started GROUP BY user_id, start_time"""
