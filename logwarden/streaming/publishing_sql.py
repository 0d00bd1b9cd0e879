"""Reference SQL for the final entries of the published store."""

from logwarden.streaming.hot_pages_sql import HOT_PAGES_JOB
from logwarden.streaming.login_fails_sql import LOGIN_FAIL_JOB

STORE_PUBLISH_JOB = f"""
(SELECT 'hoturl' AS store_key, ranking AS store_value, NULL::BIGINT AS expire_time
    FROM ({HOT_PAGES_JOB}) ORDER BY window_end DESC LIMIT 1)
UNION ALL SELECT flag_key, 'yes', max(expire_time) FROM ({LOGIN_FAIL_JOB}) GROUP BY flag_key"""
