"""Reference SQL for the final results of the streaming page jobs."""

from logwarden.sql_parts import READABLE_REQUESTS, floor_to, explode_windows, rankings

_WINDOWED = explode_windows(READABLE_REQUESTS, "timest")

HOT_PAGES_JOB = f"""
SELECT * FROM {rankings(f"(SELECT * FROM {_WINDOWED} WHERE arrival_ms < window_end + 2000)")}"""

_PLAUSIBLE = f"(SELECT * FROM {READABLE_REQUESTS} WHERE timest <= arrival_ms + 60000)"

# Assumes the input is read in a single micro-batch.
HOT_PAGES_WATERMARKED = f"""
SELECT * FROM {rankings(explode_windows(_PLAUSIBLE, "timest"))}
WHERE window_end <= (SELECT max(timest) - 2000 FROM {_PLAUSIBLE})"""

HOT_URL_STORE_UPSERT = f"""
WITH newest AS (
    SELECT 'hoturl' AS store_key, ranking AS store_value, NULL::BIGINT AS expire_time
    FROM {rankings(_WINDOWED)} ORDER BY window_end DESC LIMIT 1)
SELECT * FROM newest UNION ALL SELECT * FROM kv_store ANTI JOIN newest USING (store_key)"""

PAGE_MINUTE_COUNTS_STREAM = f"""
SELECT {floor_to("timest", 60000)} AS minute_start, url, count(*) AS cnt,
    max(arrived_at) AS last_arrived_at
FROM {READABLE_REQUESTS} GROUP BY ALL"""
