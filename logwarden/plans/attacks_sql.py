"""SQL reference queries for the attack reports."""

from logwarden.sql_parts import LABELS, USER_LOGINS, explode_windows, status_sequences

TAKEOVER_ACTIVITY = f"""
SELECT s.msg_id, s.user_id, s.ip, s.event_time AS success_time, count(r.msg_id) AS n_requests,
    count(DISTINCT req_uri) AS n_pages, first(req_uri ORDER BY timest, r.msg_id) AS first_uri
FROM {status_sequences(USER_LOGINS, ["fail", "fail", "fail", "success"])} s
    LEFT JOIN requests r ON r.user_id = s.user_id AND r.ip = s.ip
        AND s.event_time <= timest AND timest < s.event_time + 600000
GROUP BY ALL"""

SPREAD_ATTACK_WINDOWS = " UNION ALL ".join(
    f"""
    SELECT window_end, '{kind}' AS kind, {subject_col}::VARCHAR AS subject,
        count(DISTINCT {distinct_col}) AS n_distinct, count(*) AS n_fails
    FROM {explode_windows(USER_LOGINS, "event_time", 600000, 300000)}
    WHERE event_type = 'fail' AND ip IS NOT NULL
    GROUP BY window_end, {subject_col} HAVING n_distinct >= 4"""
    for kind, subject_col, distinct_col in (
        ("address", "ip", "user_id"),
        ("account", "user_id", "ip"),
    )
)

ATTACK_GROUPS = """
WITH RECURSIVE link AS (
    SELECT user_id, ip FROM logins
    WHERE user_id IS NOT NULL AND ip IS NOT NULL AND event_type = 'fail'
    EXCEPT SELECT user_id, ip FROM logins WHERE event_type = 'success'),
member(user_id, group_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM link
    UNION ALL
    SELECT link.user_id, min(offered.group_id)
    FROM (
        SELECT ip, min(group_id) AS group_id FROM member JOIN link USING (user_id) GROUP BY ip
    ) offered
        JOIN link USING (ip)
        JOIN recurring.member known ON known.user_id = link.user_id
    WHERE offered.group_id < known.group_id GROUP BY link.user_id)
SELECT user_id, group_id, n_users, n_addresses
FROM member JOIN (
    SELECT group_id, count(DISTINCT user_id) AS n_users, count(DISTINCT ip) AS n_addresses
    FROM member JOIN link USING (user_id) GROUP BY group_id) USING (group_id)"""

ATTACK_ADDRESS_HOPS = f"""
WITH RECURSIVE link AS (
    SELECT DISTINCT user_id, ip FROM logins
    WHERE user_id IS NOT NULL AND ip IS NOT NULL AND event_type = 'fail'),
reached(ip, hops, source_ip) USING KEY (ip) AS (
    SELECT ip, 0, ip FROM {LABELS} WHERE label = 1
    UNION ALL
    SELECT ip, min(hops) + 1, min(source_ip)
    FROM link JOIN (
        SELECT user_id, min(hops) AS hops, min(source_ip) AS source_ip
        FROM reached JOIN link USING (ip) GROUP BY user_id) USING (user_id)
    WHERE ip NOT IN (SELECT ip FROM recurring.reached) GROUP BY ip)
SELECT * FROM reached"""
