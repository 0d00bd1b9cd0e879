"""SQL implementations of the ingestion data quality reports."""

from logwarden.sql_parts import LOGIN_LINES, REQUEST_LINES, floor_to, trimmed

REJECTED_REQUESTS = (
    f"SELECT msg_id, line, reason FROM {REQUEST_LINES} WHERE reason IS NOT NULL"
)

LOGIN_LOG_STRICT_CHECK = f"""
SELECT msg_id, reason, row_number() OVER (ORDER BY arrived_at, msg_id) = 1 AS stops_load
FROM {LOGIN_LINES} WHERE reason IS NOT NULL"""

REQUEST_FORMAT_AUDIT = f"""
SELECT {floor_to("arrival_ms", 3600000)} AS hour_start,
    count(*) AS n_lines,
    count(reason) AS n_unreadable,
    count(*) FILTER (
        reason IS NULL
        AND list_transform(fields[2:5], lambda field: {trimmed("string_split(field, ':')[1]")})
            <> ['event', 'reqUri', 'ip', 'userId']) AS n_wrong_label,
    count(*) FILTER (reason IS NULL AND fields[3] LIKE '%:%:%') AS n_uri_cut,
    count(*) FILTER (reason IS NULL AND fields[4] LIKE '%:%:%') AS n_ip_cut,
    count(*) FILTER (reason IS NULL AND len(fields) > 5) AS n_extra_fields
FROM {REQUEST_LINES} GROUP BY hour_start"""
