"""SQL implementations of the hot-page reports."""

from logwarden.sql_parts import (
    PAGE_VIEWS,
    READABLE_REQUESTS,
    floor_to,
    explode_windows,
    ranked_pages,
    utc_date,
)

HOT_PAGES_BACKFILL = f"""
SELECT window_end, page_rank, url, cnt, window_total, {utc_date("window_end")} AS event_day
FROM {ranked_pages(explode_windows(READABLE_REQUESTS, "timest"))} WHERE page_rank <= 2"""

SLIDING_PAGE_COUNTS = f"""
SELECT window_end, url, window_end - 10000 AS window_start, count(*) AS cnt
FROM {explode_windows(PAGE_VIEWS, "timest")} GROUP BY window_end, url"""

HOT_PAGES_LAST_HOUR = f"""
SELECT window_end, page_rank, url, cnt
FROM {ranked_pages(explode_windows(PAGE_VIEWS, "timest", 3600000, 300000))} WHERE page_rank <= 10"""

TOP_PAGES_BY_VISITORS = f"""
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY n_users DESC, url))::INT AS page_rank,
    url, n_users, n_requests
FROM (
    SELECT {floor_to("timest", 3600000)} AS hour_start, url,
        count(DISTINCT user_id) AS n_users, count(*) AS n_requests
    FROM {PAGE_VIEWS} WHERE user_id IS NOT NULL GROUP BY ALL)
QUALIFY page_rank <= 10"""

HOT_PAGE_STREAKS = f"""
SELECT url, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
    count(*) AS n_windows, count(*) FILTER (page_rank = 1) AS n_first, max(cnt) AS peak_count
FROM (
    SELECT *, window_end - 5000 * row_number() OVER (PARTITION BY url ORDER BY window_end) AS streak
    FROM {ranked_pages(explode_windows(PAGE_VIEWS, "timest"))} WHERE page_rank <= 2)
GROUP BY url, streak"""

RISING_PAGES = f"""
WITH counts AS (
    SELECT window_end, url, count(*) AS cnt
    FROM {explode_windows(PAGE_VIEWS, "timest", 300000, 300000)} GROUP BY ALL),
gains AS (
    SELECT c.*, coalesce(p.cnt, 0) AS previous_cnt, c.cnt - previous_cnt AS gain
    FROM counts c LEFT JOIN counts p ON p.url = c.url AND p.window_end = c.window_end - 300000)
SELECT window_end,
    (row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, url))::INT AS page_rank,
    url, cnt, previous_cnt, gain
FROM gains WHERE gain > 0 QUALIFY page_rank <= 2"""
