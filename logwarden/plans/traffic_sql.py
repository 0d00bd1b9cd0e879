"""Plain SQL implementations of the traffic reports."""

from logwarden.sql_parts import PAGE_VIEWS, floor_to, explode_windows

PAGE_TRAFFIC_ROLLUP = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, *, cnt / sum(cnt) OVER (PARTITION BY period_start) AS traffic_share
    FROM (
        SELECT {floor_to("timest", period_ms)} AS period_start, url, count(*) AS cnt
        FROM {PAGE_VIEWS} GROUP BY ALL)"""
    for grain, period_ms in (("hour", 3600000), ("day", 86400000))
)

ADDRESS_REQUEST_PEAKS = f"""
SELECT ip, cnt AS peak_count, window_end AS peak_window_end, pages AS peak_pages,
    (sum(cnt) OVER (PARTITION BY ip) // 2)::BIGINT AS n_requests
FROM (
    SELECT ip, window_end, count(*) AS cnt, count(DISTINCT req_uri) AS pages
    FROM {explode_windows("requests", "timest")}
    WHERE timest IS NOT NULL AND ip IS NOT NULL GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY cnt DESC, window_end) = 1"""

PAGE_TRAFFIC_SPIKES = f"""
SELECT window_end, url, cnt, total / 12 AS base_mean,
    sqrt(12 * squares - total * total) / 12 AS base_sd
FROM (
    SELECT *, coalesce(sum(cnt) OVER w, 0) AS total, coalesce(sum(cnt * cnt) OVER w, 0) AS squares
    FROM (
        SELECT window_end, url, count(*) AS cnt
        FROM {explode_windows(PAGE_VIEWS, "timest", 300000, 300000)} GROUP BY ALL)
    WINDOW w AS (
        PARTITION BY url ORDER BY window_end RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING))
WHERE cnt >= 10 AND 12 * cnt > total
    AND (12 * cnt - total) * (12 * cnt - total) > 9 * (12 * squares - total * total)"""

REQUEST_SEQUENCES = """
SELECT msg_id, user_id, lag(timest, 2) OVER w AS search_time, timest AS post_time,
    lag(req_uri, 2) OVER w AS search_uri, lag(req_uri) OVER w AS view_uri, req_uri AS post_uri
FROM requests WHERE user_id IS NOT NULL AND timest IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY timest, msg_id)
QUALIFY lag(event, 2) OVER w = 'search' AND lag(event) OVER w = 'view' AND event = 'post'
    AND post_time - search_time < 30000"""
