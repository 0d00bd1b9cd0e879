"""Plain SQL implementations of the rule log reports."""

from logwarden.sql_parts import (
    FINAL_RULES,
    EFFECTIVE_AT_ARRIVAL,
    KNOWN_KEYS,
    READABLE_RULES,
    IS_CURRENT_VERSION,
    key_by_rule,
    valid_changes,
    rule_versions,
)

RULE_LOG_VALIDATE = f"""
WITH applied AS (
    SELECT msg_id,
        lag(rule_state <> 'delete') OVER (PARTITION BY rule_id ORDER BY arrived_at, msg_id)
            AS present
    FROM {valid_changes(READABLE_RULES)})
SELECT msg_id, rule_id, rule_state, grouping_keys, duration_s, max_times,
    CASE
        WHEN rule_id IS NULL THEN 'unreadable'
        WHEN rule_state NOT IN ('add', 'update', 'delete') THEN 'unknown_state'
        WHEN rule_state = 'delete' THEN IF(present, 'removed', 'no_such_rule')
        WHEN NOT {KNOWN_KEYS} THEN 'unknown_key'
        WHEN duration_s NOT BETWEEN 0 AND 1000000000 THEN 'bad_duration'
        ELSE IF(present, 'replaced', 'inserted')
    END AS effect
FROM login_rule LEFT JOIN {READABLE_RULES} USING (msg_id) LEFT JOIN applied USING (msg_id)"""

ACTIVE_RULES = f"""
SELECT rule_id, version_id, grouping_keys, duration_s, max_times FROM {FINAL_RULES}"""

RULE_VERSIONS = f"SELECT * FROM {rule_versions()}"

RULE_FANOUT = f"""
SELECT msg_id, rule_id, group_key, event_type, event_time FROM {key_by_rule("logins", IS_CURRENT_VERSION)}"""

RULE_VERSION_LOAD = f"""
SELECT version_id, rule_id,
    coalesce(sum(n), 0)::BIGINT AS n_logins,
    coalesce(sum(fails), 0)::BIGINT AS n_fails,
    count(group_key) AS n_groups,
    first(group_key ORDER BY n DESC, group_key) AS top_group_key,
    coalesce(max(n), 0) AS top_group_logins
FROM {rule_versions()} LEFT JOIN (
    SELECT version_id, group_key, count(*) AS n, count(*) FILTER (event_type = 'fail') AS fails
    FROM {key_by_rule("logins", EFFECTIVE_AT_ARRIVAL)} GROUP BY ALL) USING (version_id)
GROUP BY version_id, rule_id"""

RULE_KEY_FIELD_PROFILE = """
WITH field AS (
    SELECT 'userId' AS field_name, user_id::VARCHAR AS text, user_id AS number FROM logins
    UNION ALL SELECT 'ip', ip, NULL FROM logins
    UNION ALL SELECT 'eventType', event_type, NULL FROM logins
    UNION ALL SELECT 'eventTime', event_time::VARCHAR, event_time FROM logins),
profile AS (
    SELECT field_name, count(*) AS n_values, count(DISTINCT text) AS n_distinct,
        first(text ORDER BY frequency DESC, text) AS top_value, max(frequency) AS top_count,
        min(number)::DECIMAL(38, 0) AS min_number, max(number)::DECIMAL(38, 0) AS max_number,
        avg(number) AS mean_number
    FROM (SELECT *, count(*) OVER (PARTITION BY field_name, text) AS frequency FROM field)
    WHERE text IS NOT NULL GROUP BY field_name)
SELECT field_name, field_name IN ('userId', 'ip', 'eventType', 'eventTime') AS known,
    IF(known, coalesce(n_values, 0), NULL) AS n_values,
    IF(known, coalesce(n_distinct, 0), NULL) AS n_distinct,
    top_value, top_count, min_number, max_number, mean_number
FROM (SELECT DISTINCT unnest(grouping_keys) AS field_name FROM rule_changes)
    LEFT JOIN profile USING (field_name)
WHERE field_name IS NOT NULL"""
