"""Shared subqueries for the ``_sql`` modules.

Those modules define each job's expected result in plain DuckDB SQL, favoring clarity over
scalability. The jobs never run this SQL; the tests use it as a reference implementation.
"""

from collections.abc import Sequence


def floor_to(time: str, interval: int) -> str:
    """Round ``time`` down to a multiple of ``interval``."""
    return f"({time} - (({time} % {interval}) + {interval}) % {interval})"


def utc_date(time: str) -> str:
    """Convert ``time`` from epoch milliseconds to a UTC date."""
    return f"(DATE '1970-01-01' + ({floor_to(time, 86400000)} // 86400000)::INT)"


def explode_windows(
    relation: str, time: str, size: int = 10000, slide: int = 5000
) -> str:
    """Emit each row once per sliding window containing its ``time``, adding ``window_end``."""
    return f"""(
    SELECT *, {floor_to(time, slide)} + unnest(range({slide}, {size + 1}, {slide})) AS window_end
    FROM {relation})"""


ARRIVAL_MS = f"({floor_to('epoch_us(arrived_at)', 1000)} // 1000)"


def _field_value(position: int) -> str:
    field = f"fields[{position}]"
    return f"IF(regexp_matches({field}, '(?s):.*[^:]'), string_split({field}, ':')[2], NULL)"


def trimmed(text: str) -> str:
    """Strip leading and trailing spaces and control characters from ``text``."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _parse_integer(text: str, data_type: str) -> str:
    return f"IF(regexp_full_match({text}, '[+-]?[0-9]+'), TRY_CAST({text} AS {data_type}), NULL)"


def _split_fields(topic: str) -> str:
    return f"""(
    SELECT *, {ARRIVAL_MS} AS arrival_ms, string_split(rtrim(line, ','), ',') AS fields
    FROM {topic})"""


REQUEST_LINES = f"""(
SELECT *,
    {_parse_integer(trimmed("fields[1]"), "BIGINT")} AS timest,
    {trimmed(_field_value(2))} AS event,
    {trimmed(_field_value(3))} AS url,
    {trimmed(_field_value(4))} AS ip,
    {_parse_integer(trimmed(_field_value(5)), "INT")} AS user_id,
    CASE
        WHEN line IS NULL THEN 'no_line'
        WHEN len(fields) < 5 THEN 'too_few_fields'
        WHEN timest IS NULL OR timest NOT BETWEEN 0 AND 253402300799999 THEN 'bad_time'
        WHEN event || url || ip || {_field_value(5)} IS NULL THEN 'missing_value'
        WHEN user_id IS NULL THEN 'bad_user_id'
    END AS reason
FROM {_split_fields("req_log")})"""

LOGIN_LINES = f"""(
SELECT *,
    {_parse_integer("fields[1]", "BIGINT")} AS event_time,
    {_field_value(4)} AS ip,
    {_parse_integer(_field_value(5), "BIGINT")} AS user_id,
    fields[6] AS event_type,
    CASE
        WHEN line IS NULL THEN 'no_line'
        WHEN len(fields) < 6 THEN 'too_few_fields'
        WHEN user_id IS NULL THEN 'bad_user_id'
        WHEN ip IS NULL THEN 'missing_ip'
        WHEN event_time IS NULL OR event_time NOT BETWEEN 0 AND 253402300799999 THEN 'bad_time'
    END AS reason
FROM {_split_fields("login_log")})"""

READABLE_REQUESTS = f"(SELECT * FROM {REQUEST_LINES} WHERE reason IS NULL)"
READABLE_LOGINS = f"(SELECT * FROM {LOGIN_LINES} WHERE reason IS NULL)"
ON_TIME_LOGINS = (
    f"(SELECT * FROM {READABLE_LOGINS} WHERE arrival_ms - 5000 <= event_time)"
)

READABLE_RULES = f"""(
SELECT * FROM (
    SELECT msg_id, arrived_at,
        {_parse_integer("fields[1]", "INT")} AS rule_id,
        fields[2] AS rule_state,
        regexp_replace(fields[3], '[{{}}]', '', 'g') AS names,
        IF(regexp_full_match(names, '#+'), [], string_split(rtrim(names, '#'), '#'))
            AS grouping_keys,
        {_parse_integer("fields[4]", "BIGINT")} AS duration_s,
        {_parse_integer("fields[5]", "INT")} AS max_times
    FROM {_split_fields("login_rule")})
WHERE rule_id IS NOT NULL AND duration_s IS NOT NULL AND max_times IS NOT NULL)"""

PAGE_VIEWS = """(
SELECT *, req_uri AS url FROM requests WHERE timest IS NOT NULL AND req_uri IS NOT NULL)"""
TIMED_LOGINS = "(SELECT * FROM logins WHERE event_time IS NOT NULL)"
USER_LOGINS = f"(SELECT * FROM {TIMED_LOGINS} WHERE user_id IS NOT NULL)"


def ranked_pages(windowed_views: str) -> str:
    """Compute each page's ``cnt`` and ``page_rank`` per window, along with the ``window_total``."""
    return f"""(
    SELECT window_end, url, count(*) AS cnt,
        (row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, url))::INT AS page_rank,
        (sum(count(*)) OVER (PARTITION BY window_end))::BIGINT AS window_total
    FROM {windowed_views} GROUP BY window_end, url)"""


def rankings(windowed_views: str) -> str:
    """Format each window's top two pages as the published ranking string."""
    return f"""(
    SELECT window_end, string_agg(url || '#-#', '' ORDER BY page_rank) AS ranking,
        max(cnt) AS top_count
    FROM {ranked_pages(windowed_views)} WHERE page_rank <= 2 GROUP BY window_end)"""


def status_sequences(
    logins: str,
    statuses: Sequence[str] = ("fail", "fail", "fail"),
    key: str = "user_id",
    time: str = "event_time",
    within: int = 30000,
) -> str:
    """Select logins that complete a sequence, adding its ``first_time``, ``users`` and ``ips``."""
    return f"""(
    SELECT *, min({time}) OVER w AS first_time,
        list(user_id) OVER w AS users, list(ip) OVER w AS ips
    FROM {logins}
    WINDOW w AS (PARTITION BY {key} ORDER BY {time}, msg_id ROWS {len(statuses) - 1} PRECEDING)
    QUALIFY list(event_type) OVER w = {list(statuses)} AND {time} - first_time < {within})"""


KNOWN_KEYS = """(
len(list_filter(grouping_keys, lambda name: name IN ('userId', 'ip', 'eventType', 'eventTime')))
    = len(grouping_keys))"""


def valid_changes(changes: str) -> str:
    """Select the valid rule changes and deduplicate them."""
    return f"""(
    SELECT DISTINCT msg_id, arrived_at, rule_id, rule_state, grouping_keys, duration_s, max_times
    FROM {changes}
    WHERE rule_id IS NOT NULL AND (
        rule_state = 'delete'
        OR rule_state IN ('add', 'update') AND {KNOWN_KEYS}
            AND duration_s BETWEEN 0 AND 1000000000 AND max_times IS NOT NULL))"""


def rule_versions(changes: str = "rule_changes") -> str:
    """Build the history of rule versions with their validity intervals (SCD Type 2)."""
    return f"""(
    SELECT msg_id AS version_id, rule_id, grouping_keys, duration_s, max_times,
        arrived_at AS valid_from,
        lead(arrived_at) OVER (PARTITION BY rule_id ORDER BY arrived_at, msg_id) AS valid_to
    FROM {valid_changes(changes)} QUALIFY rule_state <> 'delete')"""


FINAL_RULES = f"(SELECT * FROM {rule_versions()} WHERE valid_to IS NULL)"

EFFECTIVE_AT_ARRIVAL = (
    "valid_from <= arrived_at AND (valid_to IS NULL OR arrived_at < valid_to)"
)
IS_CURRENT_VERSION = "valid_to IS NULL"


def key_by_rule(logins: str, join_condition: str, changes: str = "rule_changes") -> str:
    """Join logins to rule versions on ``join_condition`` and derive each row's ``group_key``."""
    return f"""(
    SELECT *, '{{' || coalesce(array_to_string(pairs, ';'), '') || '}}' AS group_key
    FROM (
        SELECT *, list_transform(grouping_keys, lambda name: name || '=' || CASE name
            WHEN 'userId' THEN user_id::VARCHAR WHEN 'ip' THEN ip
            WHEN 'eventType' THEN event_type ELSE event_time::VARCHAR END) AS pairs
        FROM {logins} JOIN {rule_versions(changes)} ON {join_condition})
    WHERE list_count(pairs) = len(pairs))"""


def runs(logins: str, keys: str, first_value_cols: Sequence[str] = ()) -> str:
    """Group consecutive failures into runs, each with its ``times`` and terminating login.

    The ``first_value_cols`` are taken from the run's first login.
    """
    return f"""(
    SELECT {keys}, {"".join(f"first({name} ORDER BY place) AS {name}, " for name in first_value_cols)}
        min(place) AS first_place,
        min(event_time) AS first_fail_time,
        list(event_time ORDER BY place) FILTER (failed) AS times,
        count(DISTINCT ip) FILTER (failed) AS n_addresses,
        max(event_time) FILTER (NOT failed) AS end_time,
        max(event_type) FILTER (NOT failed) AS ended_by
    FROM (
        SELECT *, event_type IS NOT DISTINCT FROM 'fail' AS failed, row_number() OVER w AS place,
            count(*) FILTER (event_type IS DISTINCT FROM 'fail') OVER w AS breaks
        FROM {logins}
        WINDOW w AS (
            PARTITION BY {keys} ORDER BY event_time, msg_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    GROUP BY {keys}, breaks HAVING bool_or(failed))"""


def rule_runs(keyed_logins: str) -> str:
    """Group keyed logins into failure runs, each with the rule version of its first login."""
    first_value_cols = ("user_id", "version_id", "duration_s", "max_times")
    return runs(keyed_logins, "rule_id, group_key", first_value_cols)


def _runs_over_threshold(candidate_runs: str) -> str:
    return f"""(
    SELECT *, len(so_far) AS n_fails, so_far[-1] AS last_fail_time
    FROM (SELECT *, list_filter(times, lambda t: t <= fire_time) AS so_far FROM {candidate_runs})
    WHERE first_fail_time <= fire_time AND (end_time IS NULL OR end_time > fire_time)
        AND len(so_far) > max_times)"""


def own_deadline_alerts(runs_with_rules: str) -> str:
    """Select runs that are open and over the failure threshold at their own deadline."""
    return _runs_over_threshold(
        f"(SELECT *, first_fail_time + 1000 * duration_s AS fire_time FROM {runs_with_rules})"
    )


def deadline_alerts(keyed_logins: str) -> str:
    """Select runs that are open and over the failure threshold at any deadline in their group."""
    return _runs_over_threshold(f"""(
    WITH run AS {rule_runs(keyed_logins)},
    deadline AS (
        SELECT DISTINCT rule_id, group_key, first_fail_time + 1000 * duration_s AS fire_time
        FROM run)
    SELECT * FROM run JOIN deadline USING (rule_id, group_key))""")


LABELS = """(
SELECT ip, last(is_attack ORDER BY reviewed_at, review_id) AS label
FROM ip_reviews WHERE ip IS NOT NULL AND is_attack IN (0, 1) GROUP BY ip)"""
