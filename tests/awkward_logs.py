"""Half an hour of synthetic logs with frequent edge cases and some deliberately corrupt records.

Timestamps are within a millisecond of a whole second, so ties and boundary values are common. One
user has a third of the rows, one never succeeds, and one message is replayed hundreds of times.
"""

from random import Random

from tests.support import MIDNIGHT, make_login_line, make_request_line

_START = MIDNIGHT - 900_000
_PAGES = [
    "/",
    "/",
    "/",
    "/a",
    "/A",
    "/b",
    "",
    " /b ",
    "/c:80",
    "/x#-#y",
    "/～",
    "/\U0001f600",
]
_STATUSES = ["fail"] * 14 + ["success"] * 4 + ["FAIL", "fail "]
_DELAYS = [0] * 12 + [
    0.5,
    300,
    999,
    1999,
    2000,
    2000,
    5000,
    5000.5,
    5001,
    12_000,
    200_000,
    -8000,
]

_BROKEN_LINES = [
    None,
    "",
    ",,,,,,",
    "garbage",
    f"x{MIDNIGHT},event:view,reqUri:/a,ip:1,userId:1,fail",
    f"{MIDNIGHT},event:view,reqUri:,ip::,userId:1,fail",
    f"{MIDNIGHT},event:view,reqUri:/a,ip:1,userId:3000000000,fail\r",
    f" {MIDNIGHT} ,kind: view , reqUri : ,ip:2001:db8::1,userId: +02 ,fail,,",
    f"{MIDNIGHT},event:view,reqUri:/a\n{MIDNIGHT},event:view,reqUri:/a,ip:1,userId:1",
    '-1,event:"view",reqUri:/\ufeff\t,ip:1,userId:1,fail',
    "0,event:view,reqUri:/first,ip:1,userId:-1,fail",
    "253402300799999,event:view,reqUri:/last,ip:1,userId:1,fail",
    "253402300800000,event:view,reqUri:/a,ip:1,userId:1,fail",
]

# Offset from the start in seconds, rule ID, state, grouping keys, duration, max failures.
_RULE_CHANGES = [
    (20, 1, "add", ["userId"], 10, 2),
    (20, 2, "update", ["userId", "ip"], 60, 1),
    (100, 3, "add", [], 5, 3),
    (200, 4, "add", ["userId"], 0, 0),
    (300, 1, "update", ["userId"], 300, 4),
    (400, 2, "update", ["ip", "ip"], 30, 2),
    (450, 1, "pause", ["ip"], 1, 1),
    (500, 3, "delete", ["country"], -1, 0),
    (600, 5, "add", ["eventType"], 20, -1),
    (700, 1, "update", ["userId"], 3, 1),
    (800, 6, "add", ["ip"], 10, 1),
    (800, 6, "delete", ["ip"], 10, 1),
    (900, 4, "delete", ["userId"], 0, 0),
    (900, 4, "add", ["userId", "eventTime"], 0, 1),
    (950, 7, "add", ["country"], 10, 1),
    (960, 7, "add", [""], 10, 1),
    (970, 7, "add", ["ip"], 10**9 + 1, 1),
    (980, 8, "delete", ["ip"], 1, 1),
    (1000, 3, "add", [], 10**9, 2),
    (1200, 9, "add", ["userId"], 30, 10**6),
]


def generate_edge_case_logs(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def generate_event() -> tuple[float, int, int, str]:
        event_time = _START + 1000 * rng.randrange(1800) + choice([0, 0, 0, 0, 1, -1])
        user = choice([7, choice([1, 2, 3, -4, 66, 66]), rng.randrange(100, 160)])
        return (
            event_time + choice(_DELAYS),
            event_time,
            user,
            f"10.0.0.{choice([user, user, user + 1, 9])}",
        )

    def choose_status(user: int) -> str:
        return "fail" if user == 66 else choice(_STATUSES)

    def assign_ids_and_shuffle(rows: list[tuple]) -> list[tuple]:
        ids = rng.sample(range(-len(rows), 10 * len(rows)), len(rows))
        return rng.sample([(msg_id, *row) for msg_id, row in zip(ids, rows)], len(rows))

    def make_topic_rows(lines: list[tuple]) -> list[tuple]:
        return assign_ids_and_shuffle(
            lines + lines[:30] + [(MIDNIGHT, line) for line in _BROKEN_LINES]
        )

    def make_history_rows(rows: list[tuple], replayed: tuple) -> list[tuple]:
        with_nulls = [
            (at, *[None if rng.random() < 0.02 else v for v in rest])
            for at, *rest in rows
        ]
        with_ids = assign_ids_and_shuffle(with_nulls)
        return with_ids + with_ids[:60] + [(10**15, *replayed)] * 300

    logins = [
        (*row, choose_status(row[2])) for row in (generate_event() for _ in range(2500))
    ]
    requests = [
        (*generate_event(), choice(_PAGES + [f"/t/{rng.randrange(99)}"] * 4))
        for _ in range(2500)
    ]
    for event_time in (-1, -86_400_001, MIDNIGHT // 1000):
        logins += [(MIDNIGHT, event_time, 2**63 - 1, "", "fail")] * 4
        requests += [(MIDNIGHT, event_time, -(2**63), "", "/")]
    changes = [(_START + 1000 * offset_s, *rest) for offset_s, *rest in _RULE_CHANGES]
    rule_lines = [
        (at, f"{rule},{state},{{{'#'.join(keys) if keys else '#'}}},{duration},{limit}")
        for at, rule, state, keys, duration, limit in changes
    ]
    rule_changes = [(msg_id, *change) for msg_id, change in enumerate(changes)] + [
        (90, MIDNIGHT, None, "add", ["ip"], 1, 1),
        (91, MIDNIGHT, 1, None, ["ip"], 1, 1),
        (92, MIDNIGHT, 1, "add", None, 1, 1),
        (93, MIDNIGHT, 1, "add", ["ip", None], 1, 1),
        (94, MIDNIGHT, 1, "add", ["ip"], None, 1),
        (95, MIDNIGHT, 1, "add", ["ip"], 1, None),
    ]
    rule_lines += [
        (MIDNIGHT, line) for line in (None, "# note", "1,add,{ip}, 1,1", "1,add,,1,1")
    ]
    return {
        "req_log": make_topic_rows(
            [(at, make_request_line(t, url, u, ip)) for at, t, u, ip, url in requests]
        ),
        "login_log": make_topic_rows(
            [(at, make_login_line(t, u, s, ip)) for at, t, u, ip, s in logins]
        ),
        "login_rule": [(msg_id, *line) for msg_id, line in enumerate(rule_lines)],
        "requests": make_history_rows(
            [
                (at, t, choice(["search", "view", "post"]), p, ip, u)
                for at, t, u, ip, p in requests
            ],
            replayed=(MIDNIGHT, MIDNIGHT, "view", "/a", "10.0.0.7", 7),
        ),
        "logins": make_history_rows(
            [(at, u, ip, s, t) for at, t, u, ip, s in logins],
            replayed=(MIDNIGHT, 7, "10.0.0.7", "fail", MIDNIGHT),
        ),
        "rule_changes": rule_changes + rule_changes[:3],
        "kv_store": [
            ("hoturl", "/old#-#", 5),
            ("logfail7", "no", None),
            ("logfail-999", None, None),
            ("logfail1", "yes", 2 * MIDNIGHT),
            ("logfail01", "yes", MIDNIGHT),
            ("logfail5\n", "yes", None),
            ("logfail", "yes", None),
            ("session", "abc", 0),
        ],
        "ip_reviews": [
            (
                review_id,
                MIDNIGHT + choice([0, 1]),
                f"10.0.0.{choice(range(170))}",
                choice([0, 0, 1, None]),
            )
            for review_id in range(120)
        ]
        + [(120, MIDNIGHT, None, 1)],
    }
