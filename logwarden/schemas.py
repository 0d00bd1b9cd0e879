"""Explicit schemas for all inputs. Schemas are never inferred from files.

``arrived_at`` is the broker's ingestion time; every other time is epoch milliseconds from the
sender's clock. Arrival order is ``arrived_at``, then ``msg_id``.
"""

MESSAGES_SCHEMA = "msg_id bigint, arrived_at timestamp, line string"

REQUESTS_SCHEMA = (
    "msg_id bigint, arrived_at timestamp, timest bigint, event string, req_uri string, "
    "ip string, user_id bigint"
)

LOGINS_SCHEMA = (
    "msg_id bigint, arrived_at timestamp, user_id bigint, ip string, event_type string, "
    "event_time bigint"
)

RULE_CHANGES_SCHEMA = (
    "msg_id bigint, arrived_at timestamp, rule_id bigint, rule_state string, "
    "grouping_keys array<string>, duration_s bigint, max_times int"
)

STORE_ENTRIES_SCHEMA = "store_key string, store_value string, expire_time bigint"

IP_REVIEWS_SCHEMA = "review_id bigint, reviewed_at timestamp, ip string, is_attack int"

# The event-time column (sender's clock) of each stored log.
EVENT_TIME_COLUMNS = {"requests": "timest", "logins": "event_time"}

# Columns that identify a log row. The stored history can contain duplicates of a message, so
# jobs that process it in order read it with ``row_no``, the row's index within its file.
ROW_NO = "row_no"
ROW_IDENTITY = ("msg_id", ROW_NO)

TABLE_SCHEMAS = {
    "req_log": MESSAGES_SCHEMA,
    "login_log": MESSAGES_SCHEMA,
    "login_rule": MESSAGES_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "logins": LOGINS_SCHEMA,
    "rule_changes": RULE_CHANGES_SCHEMA,
    "kv_store": STORE_ENTRIES_SCHEMA,
    "ip_reviews": IP_REVIEWS_SCHEMA,
}
