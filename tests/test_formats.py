"""Test log parsing and field lookups. All lines are synthetic, many deliberately malformed."""

from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import lit

from logwarden import sql_parts
from logwarden.functions.fields import get_field_as, group_key, dynamic_group_key
from logwarden.functions.frames import literal_rows
from logwarden.plans.ingest import request_files_load
from logwarden.sources.formats import (
    LOGIN_COLUMNS,
    REQUEST_COLUMNS,
    RULE_COLUMNS,
    parse_logins,
    parse_requests,
    parse_rules,
    filter_readable,
    require_readable,
)
from logwarden.sources.tables import read_table
from logwarden.sources.topics import Topic, from_kafka
from tests.support import (
    MIDNIGHT,
    assert_matches_sql,
    make_login_line,
    make_request_line,
    collect_sorted_rows,
    write_tables,
)

REQUEST_CASES = {
    "5,event:view,reqUri:/a,ip:h,userId:1": (5, "view", "/a", "h", 1),
    " 5\t,event: view ,reqUri:\x00/a ,ip:h,userId: +02 ,extra": (
        5,
        "view",
        "/a",
        "h",
        2,
    ),
    "5,any:view,label:/c:8080,ip:::1,:-1": (5, "view", "/c", "", -1),
    "5,event:view,reqUri: ,ip:\xa0h,userId:1": (5, "view", "", "\xa0h", 1),
    None: "no_line",
    "": "too_few_fields",
    "5,event:view,reqUri:/a,ip:h,,,": "too_few_fields",
    "5.0,event:view,reqUri:/a,ip:h,userId:1": "bad_time",
    "5\x7f,event:view,reqUri:/a,ip:h,userId:1": "bad_time",
    "-5,event:view,reqUri:/a,ip:h,userId:1": "bad_time",
    "5,event:view,reqUri:,ip:h,userId:1": "missing_value",
    "5,event:view,reqUri:::,ip:h,userId:1": "missing_value",
    "5,event:view,reqUri:/a,ip:h,userId:3000000000": "bad_user_id",
    "5,event:view,reqUri:/a,ip:h,userId:١": "bad_user_id",
}

LOGIN_CASES = {
    "5,,,ip:2001:db8::1,username:3000000000,fail": (3000000000, "2001", "fail", 5),
    "+5,a,b,ip: h ,username:-1:x,fail\r,more": (-1, " h ", "fail\r", 5),
    "5,a,b,ip:h,username:1,,more": (1, "h", "", 5),
    "5,a,b,ip:h,username:1,": "too_few_fields",
    "x,a,b,ip:,username: 1,fail": "bad_user_id",
    "5,a,b,ip:h,username:9223372036854775808,fail": "bad_user_id",
    "x,a,b,ip:,username:1,fail": "missing_ip",
    "5 ,a,b,ip:h,username:1,fail": "bad_time",
}

RULE_CASES = {
    "1,add,{userId#ip},60,2": (1, "add", ["userId", "ip"], 60, 2),
    "1,Add,a}##{b#,-1,-2,more": (1, "Add", ["a", "", "b"], -1, -2),
    "1,add,{#},0,0": (1, "add", [], 0, 0),
    "1,add,{},0,0": (1, "add", [""], 0, 0),
    "1,add,{ip},60": "too_few_fields",
    "1,add,{ip}, 60,2": "bad_number",
}


@pytest.mark.parametrize(
    ("parse", "columns", "expected"),
    [
        (parse_requests, REQUEST_COLUMNS, REQUEST_CASES),
        (parse_logins, LOGIN_COLUMNS, LOGIN_CASES),
        (parse_rules, RULE_COLUMNS, RULE_CASES),
    ],
)
def test_parsers_return_values_or_error_reason(
    spark, tmp_path, parse, columns, expected
):
    write_tables(tmp_path, req_log=[(0, 0, line) for line in expected])
    rows = parse(read_table(spark, tmp_path, "req_log")).collect()
    assert {
        row.line: row.fault or tuple(row[name] for name in columns) for row in rows
    } == expected


def test_parsers_match_reference_sql_on_fuzzed_lines(spark, tmp_path):
    rng = Random(3)
    noise = ["", "", *",,::: \t\n\x00\x1f\x7f\x85+-09.eLD#{}é\u3000٣", "9" * 9]

    def make_fuzzed_messages(line: str) -> list[tuple]:
        messages = []
        for msg_id in range(6000):
            characters = list(line) + [""]
            for index in rng.sample(range(len(characters)), rng.randint(1, 3)):
                characters[index] = rng.choice(noise) + rng.choice(
                    ["", characters[index]]
                )
            messages.append((msg_id, 0, "".join(characters)))
        return messages

    write_tables(
        tmp_path,
        req_log=make_fuzzed_messages(make_request_line(15, "/", 27, "h")),
        login_log=make_fuzzed_messages("15,,,ip:h,username:27,f"),
        login_rule=make_fuzzed_messages("1,add,{a#b},60,2"),
    )
    requests_df = parse_requests(read_table(spark, tmp_path, "req_log"))
    requests_df = requests_df.withColumnRenamed("req_uri", "url")
    logins_df = parse_logins(read_table(spark, tmp_path, "login_log"))
    rules_df = parse_rules(read_table(spark, tmp_path, "login_rule"))
    for parsed_df, source_sql in (
        (requests_df, sql_parts.REQUEST_LINES),
        (logins_df, sql_parts.LOGIN_LINES),
    ):
        errors_df = parsed_df.selectExpr("msg_id", "fault AS reason")
        assert_matches_sql(
            errors_df, f"SELECT msg_id, reason FROM {source_sql}", tmp_path
        )
    for parsed_df, source_sql in (
        (requests_df, sql_parts.READABLE_REQUESTS),
        (logins_df, sql_parts.READABLE_LOGINS),
        (rules_df, sql_parts.READABLE_RULES),
    ):
        valid_df = filter_readable(parsed_df)
        sql = f"SELECT {', '.join(valid_df.columns)} FROM {source_sql}"
        assert assert_matches_sql(valid_df, sql, tmp_path) > 1000


def test_strict_parsing_raises_on_malformed_line(spark, tmp_path):
    write_tables(
        tmp_path, login_log=[(1, 0, make_login_line(5, 1, "fail")), (2, 0, "junk")]
    )
    with pytest.raises(Exception, match="message 2 is unreadable"):
        require_readable(parse_logins(read_table(spark, tmp_path, "login_log"))).count()


def test_file_and_topic_sources_produce_same_reconciliation_totals(spark, tmp_path):
    lines = [
        make_request_line(5, '/"é"\t'),
        make_request_line(9, "/\U0001f600"),
        "",
        "junk",
        "junk",
    ]
    partition_dir = tmp_path / "files" / "arrival_day=2020-09-14"
    partition_dir.mkdir(parents=True)
    for name, file_lines in (("a.log", lines[:3]), ("b.log", lines[3:])):
        (partition_dir / name).write_text(
            "".join(f"{line}\n" for line in file_lines), "utf-8"
        )
    topic = write_tables(
        tmp_path, req_log=[(n, MIDNIGHT, line) for n, line in enumerate(lines)]
    )
    expected = [(date(2020, 9, 14), 5, sum(map(len, lines)), 2, 2, 5, 9)]
    for source in ({"req_log": Topic(str(partition_dir.parent), "text")}, topic):
        assert collect_sorted_rows(request_files_load(spark, source)) == expected


def make_kafka_records(spark, timestamp: datetime, timestamp_type: int):
    records = [("é".encode(), 0, 7), (b"a\xff", 1, 7), (None, 0, 8)]
    return spark.createDataFrame(
        [(*record, timestamp, timestamp_type) for record in records],
        "value binary, partition int, offset bigint, timestamp timestamp, timestampType int",
    )


def test_from_kafka_rejects_producer_timestamps(spark):
    with pytest.raises(Exception, match="LogAppendTime"):
        from_kafka(
            make_kafka_records(spark, datetime(2020, 9, 14), timestamp_type=0)
        ).collect()


def test_from_kafka_converts_records_to_messages(spark):
    timestamp = datetime(2020, 9, 14, 12)
    records_df = make_kafka_records(spark, timestamp, timestamp_type=1)
    ids, arrival_times, lines = zip(*collect_sorted_rows(from_kafka(records_df)))
    assert len(set(ids)) == 3
    assert set(arrival_times) == {timestamp}
    assert lines == ("é", "a\ufffd", None)


@pytest.fixture
def login(spark):
    schema = "user_id bigint, ip string, event_type string, event_time bigint"
    return literal_rows(
        spark, [{"user_id": 7, "ip": "a;b", "event_time": 2**53 + 1}], schema
    )


@pytest.mark.parametrize(
    ("name", "data_type", "expected"),
    [
        ("userId", "string", "7"),
        ("userId", "double", 7.0),
        ("eventTime", "decimal(38,0)", Decimal(2**53 + 1)),
        ("ip", "double", None),
        ("country", "string", None),
    ],
)
def test_get_field_as_resolves_rule_field_names(login, name, data_type, expected):
    assert collect_sorted_rows(login.select(get_field_as(lit(name), data_type))) == [
        (expected,)
    ]


@pytest.mark.parametrize(
    ("names", "expected"),
    [
        ([], "{}"),
        (["ip", "userId", "ip"], "{ip=a;b;userId=7;ip=a;b}"),
        (["userId", "eventType"], None),
    ],
)
def test_static_and_dynamic_group_keys_match(login, names, expected):
    dynamic_key = dynamic_group_key(lit(names).cast("array<string>"))
    assert collect_sorted_rows(login.select(group_key(names), dynamic_key)) == [
        (expected, expected)
    ]
