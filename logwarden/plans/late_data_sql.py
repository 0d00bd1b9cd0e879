"""SQL implementations of the late data audits."""

from logwarden.sql_parts import (
    ON_TIME_LOGINS,
    READABLE_LOGINS,
    READABLE_REQUESTS,
    explode_windows,
    rankings,
    status_sequences,
)

_PRECEDING_ROWS = (
    "(ORDER BY arrived_at, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)

_REPLAYED = explode_windows(
    f"(SELECT *, max(timest) OVER {_PRECEDING_ROWS} AS mark FROM {READABLE_REQUESTS})",
    "timest",
)

PAGE_COUNTS_WITH_LATENESS = f"""
SELECT window_end, url,
    count(*) FILTER (mark IS NULL OR mark < window_end + 999) AS n_on_time,
    count(*) FILTER (mark >= window_end + 999 AND mark < window_end + 1999) AS n_late,
    count(*) FILTER (mark >= window_end + 1999) AS n_dropped
FROM {_REPLAYED} GROUP BY window_end, url"""

LATE_COUNT_UPDATES = f"""
SELECT msg_id, window_end, url,
    row_number() OVER (PARTITION BY window_end, url ORDER BY arrived_at, msg_id) AS cnt
FROM {_REPLAYED} QUALIFY mark >= window_end + 999 AND mark < window_end + 1999"""

HOT_PAGES_ARRIVAL_REPLAY = f"""
WITH line AS {_REPLAYED},
counts AS (
    SELECT window_end, NULL::BIGINT AS late_at_mark, url, count(*) AS cnt
    FROM line WHERE mark IS NULL OR mark < window_end + 999 GROUP BY window_end, url
    UNION ALL
    SELECT window_end, IF(mark > window_end + 1000, mark, NULL), url,
        row_number() OVER (PARTITION BY window_end, url ORDER BY arrived_at, msg_id)
    FROM line QUALIFY mark >= window_end + 999 AND mark < window_end + 1999)
SELECT window_end, late_at_mark,
    array_to_string(list(url || '#-#' ORDER BY cnt DESC, url)[:2], '') AS ranking,
    max(cnt) AS top_count
FROM counts GROUP BY window_end, late_at_mark"""

LATE_LOGINS = f"""
SELECT msg_id, user_id, event_type, event_time,
    max(event_time) OVER {_PRECEDING_ROWS} - event_time AS behind_ms
FROM {READABLE_LOGINS} QUALIFY behind_ms > 5000"""

DISORDER_BOUND_SWEEP = " UNION ALL ".join(
    f"""
    SELECT '{log}' AS log_name, {bound}::BIGINT AS bound_ms, count(*) AS n_messages,
        count(*) FILTER (behind > {bound}) AS n_late, n_late / nullif(n_messages, 0) AS late_share
    FROM (
        SELECT max({time_col}) OVER {_PRECEDING_ROWS} - {time_col} AS behind
        FROM (SELECT DISTINCT msg_id, arrived_at, {time_col} FROM {log} WHERE {time_col} IS NOT NULL))"""
    for log, time_col in (("requests", "timest"), ("logins", "event_time"))
    for bound in (0, 1000, 2000, 5000, 30000, 300000)
)

LATE_RANKING_DRIFT = f"""
WITH every_line AS {explode_windows(READABLE_REQUESTS, "timest")},
in_time AS (SELECT * FROM every_line WHERE arrival_ms < window_end + 2000),
missed AS (
    SELECT window_end, count(*) FILTER (arrival_ms >= window_end + 2000) AS n_missed
    FROM every_line GROUP BY window_end)
SELECT window_end, live.ranking AS live_ranking, whole.ranking AS full_ranking, n_missed
FROM {rankings("every_line")} whole
    LEFT JOIN {rankings("in_time")} live USING (window_end)
    JOIN missed USING (window_end)
WHERE live.ranking IS DISTINCT FROM whole.ranking"""

LATE_WARNING_CORRECTIONS = f"""
WITH whole AS {status_sequences(READABLE_LOGINS)}, live AS {status_sequences(ON_TIME_LOGINS)}
SELECT msg_id, 'add' AS correction, user_id, ip AS fail_ip, event_time AS last_fail_time
FROM whole ANTI JOIN live USING (msg_id)
UNION ALL
SELECT msg_id, 'retract', user_id, ip, event_time FROM live ANTI JOIN whole USING (msg_id)"""
