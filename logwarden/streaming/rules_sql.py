"""Reference SQL for the final results of the streaming rule jobs."""

from logwarden.sql_parts import (
    EFFECTIVE_AT_ARRIVAL,
    ON_TIME_LOGINS,
    READABLE_LOGINS,
    READABLE_RULES,
    deadline_alerts,
    key_by_rule,
    valid_changes,
)

DYNAMIC_RULE_JOB = f"""
SELECT rule_id, group_key, fire_time, user_id, first_fail_time, last_fail_time,
    'loginfail times:' || n_fails AS msg
FROM {deadline_alerts(key_by_rule(ON_TIME_LOGINS, EFFECTIVE_AT_ARRIVAL, READABLE_RULES))}"""

RULE_FANOUT_STREAM = f"""
SELECT msg_id, rule_id, version_id, group_key, duration_s, max_times
FROM {key_by_rule(READABLE_LOGINS, EFFECTIVE_AT_ARRIVAL, READABLE_RULES)}"""

RULE_TABLE_UPSERT = f"""
SELECT rule_id, grouping_keys, duration_s, max_times, set_by, arrived_at AS set_at
FROM (
    SELECT *, 'rule_changes' AS set_by, 1 AS turn FROM {valid_changes("rule_changes")}
    UNION ALL SELECT *, 'login_rule', 2 FROM {valid_changes(READABLE_RULES)})
QUALIFY
    row_number() OVER (PARTITION BY rule_id ORDER BY turn DESC, arrived_at DESC, msg_id DESC) = 1
    AND rule_state <> 'delete'"""
