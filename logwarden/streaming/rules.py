"""Streaming jobs with dynamic rules. Rule changes are a second input stream of the same query."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from logwarden.functions.frames import union_by_name
from logwarden.functions.times import MIN_TIME, MAX_TIME, arrival_ms
from logwarden.operators.deadlines import (
    alert_message,
    check_deadlines,
    is_deadline_candidate,
    is_over_limit,
    snapshot_rule_params,
)
from logwarden.operators.lateness import LOGIN_WATERMARK_DELAY
from logwarden.operators.rules import (
    RULE_KEYS,
    fan_out_as_of_arrival,
    is_delete,
    build_rule_versions,
)
from logwarden.operators.runs import FailRuns
from logwarden.schemas import LOGINS_SCHEMA
from logwarden.scratch import resolve_output_folder, save
from logwarden.sinks.keyed_table import KeyedTable
from logwarden.sources.formats import filter_readable, unreadable
from logwarden.sources.tables import Source, read_table
from logwarden.streaming.batches import Batch, PendingResults, consume
from logwarden.streaming.inputs import login_history, login_stream, rule_stream
from logwarden.streaming.run_history import Revision, RunHistory
from logwarden.streaming.runner import (
    RUN_TO_COMPLETION,
    RunMode,
    for_each_batch,
    run_concurrently,
)

ALERTS_SCHEMA = (
    "rule_id int, group_key string, fire_time bigint, user_id bigint, first_fail_time bigint, "
    "last_fail_time bigint, msg string"
)
DEADLINES_SCHEMA = (
    "rule_id int, group_key string, fire_time bigint, set_at bigint, set_by bigint"
)
KEYED_LOGINS_SCHEMA = (
    "msg_id bigint, rule_id int, version_id bigint, group_key string, duration_s bigint, "
    "max_times int, arrival bigint"
)
RULE_CHANGES_SCHEMA = (
    "msg_id bigint, arrived_at timestamp, rule_id int, rule_state string, "
    "grouping_keys array<string>, duration_s bigint, max_times int"
)
RULE_ROWS_SCHEMA = (
    "rule_id bigint, grouping_keys array<string>, duration_s bigint, max_times int, set_by string, "
    "set_at timestamp, msg_id bigint, deleted boolean"
)

_RUN_SEGMENTS_SCHEMA = (
    "rule_id int, group_key string, event_time bigint, msg_id bigint, fails bigint, "
    "run struct<first_fail_time: bigint, max_times: int, deadline: bigint, user_id: bigint>"
)
_DEADLINE_KEYS = [*RULE_KEYS, "fire_time", "set_by"]


class RuleLog:
    """Changelog of the ``rule_changes`` that a job has ingested."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/rule_changes", RULE_CHANGES_SCHEMA, partition=lit(0)
        )

    def key(self, logins: DataFrame, batch: Batch) -> DataFrame:
        """Fan out each login to the rules active at its arrival, including the batch's changes."""
        changes = self.table.read().unionByName(batch.messages["login_rule"])
        return fan_out_as_of_arrival(logins, build_rule_versions(changes))

    def rekey(self, logins: KeyedTable, batch: Batch, lead: int = 0) -> list[DataFrame]:
        """Return the affected keyed logins before and after applying the batch's rule changes.

        Covers the stored ``logins`` that arrived after a change, keyed by the changed rules only.
        The table's time column may precede the arrival time by at most ``lead``. Returns an empty
        list if there are no stored logins or, as in most batches, no rule changes.
        """
        if logins.is_blank or not batch.sizes["login_rule"]:
            return []
        new_changes = batch.messages["login_rule"]
        (min_arrival,) = new_changes.agg(F.min(arrival_ms())).first()
        affected_logins = logins.during((min_arrival - lead, MAX_TIME))
        stored_changes = self.table.read().join(new_changes, "rule_id", "left_semi")
        return [
            fan_out_as_of_arrival(affected_logins, build_rule_versions(log))
            for log in (stored_changes, union_by_name(stored_changes, new_changes))
        ]


class RuleAlerts:
    """Incrementally maintains a folder's ``alerts`` table from the login and rule topics.

    Each run's deadline is stored once, indexed by time. A micro-batch recomputes the groups that
    have a new login, a login rekeyed by a rule change, or a deadline that has become due.
    """

    def __init__(self, spark: SparkSession, folder: str, run: RunMode):
        self._logins = login_history(spark, folder)
        self._rules = RuleLog(spark, folder)
        self._runs = RunHistory(spark, folder, RULE_KEYS, _RUN_SEGMENTS_SCHEMA)
        self._deadlines = KeyedTable(
            spark,
            f"{folder}/deadlines",
            DEADLINES_SCHEMA,
            _DEADLINE_KEYS,
            times=["fire_time", "set_at"],
        )
        self._alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            ALERTS_SCHEMA,
            [*RULE_KEYS, "fire_time"],
            times=["fire_time"],
        )
        self.results = PendingResults(
            "alerts", self._alerts, ["login_log"], LOGIN_WATERMARK_DELAY, run
        )

    def apply(self, batch: Batch) -> None:
        """Process one micro-batch."""
        unapplied = batch.new_to(self._logins)
        last_due = self.results.due_before(unapplied) - 1
        recompute = partial(
            self._revise,
            unapplied,
            self._logins.marks.get("last_checked", MIN_TIME),
            last_due,
        )
        unapplied.store(
            "login_log", self._logins, after=recompute, last_checked=last_due
        )
        if batch.sizes["login_rule"]:
            batch.store("login_rule", self._rules.table)

    def _revise(self, batch: Batch, last_checked: int, last_due: int) -> None:
        newly_due = last_checked + 1, last_due
        revision, logins = self._affected(batch, self._deadlines.during(newly_due))
        runs = FailRuns.of(logins, RULE_KEYS, note=snapshot_rule_params("user_id"))
        may_alert = is_over_limit(runs.timeline)
        if revision.starts is None:
            # A full computation checks no stored deadlines, so only these runs' deadlines can fire.
            may_alert &= expr("event_time <= leftovers_until")
        (run_starts, candidates), store_states = self._runs.follow(
            revision, runs, col("opens_run"), is_deadline_candidate() | may_alert
        )

        old_deadlines = revision.read(self._deadlines, "set_at")
        deadlines = revision.keep(run_starts, "event_time").selectExpr(
            *RULE_KEYS,
            "run.deadline AS fire_time",
            "event_time AS set_at",
            "msg_id AS set_by",
        )
        deadlines_to_check = (
            revision.read(self._deadlines, "fire_time", last_due)
            .join(old_deadlines, _DEADLINE_KEYS, "left_anti")
            .selectExpr(*RULE_KEYS, "fire_time", "fire_time AS due")
        )
        old_alerts = union_by_name(
            revision.read(self._alerts, "fire_time", min(last_checked, last_due)),
            self._alerts.during(newly_due),
        )

        def store_alerts() -> None:
            fired = revision.keep(
                check_deadlines(runs.timeline, candidates, deadlines_to_check),
                "fire_time",
            )
            alerts = fired.filter(f"fire_time <= {last_due}").withColumn(
                "msg", alert_message()
            )
            self.results.update(batch, self._alerts.differences(old_alerts, alerts))

        def store_deadlines() -> None:
            self._deadlines.upsert(
                self._deadlines.differences(old_deadlines, deadlines)
            )

        run_concurrently(store_alerts, store_deadlines, store_states)

    def _affected(
        self, batch: Batch, due_deadlines: DataFrame
    ) -> tuple[Revision, DataFrame]:
        """Return the groups to recompute and their keyed logins from each group's start time."""
        new_logins = self._rules.key(batch.messages["login_log"], batch)
        if self._logins.is_blank:
            return Revision(RULE_KEYS), new_logins
        affected_dfs = [
            new_logins,
            due_deadlines.withColumn("event_time", col("fire_time")),
        ]
        if rekeyed := self._rules.rekey(
            self._logins, batch, lead=LOGIN_WATERMARK_DELAY
        ):
            before, after = rekeyed
            affected_dfs += [before.exceptAll(after), after.exceptAll(before)]
        revision = Revision.of(RULE_KEYS, *affected_dfs)
        stored_logins = self._rules.key(
            self._logins.during((revision.first, MAX_TIME)), batch
        )
        # A union uses its left input's session, and only the batch's session can split its tables.
        return revision, new_logins.unionByName(
            revision.keep(stored_logins, "event_time")
        )


def dynamic_rule_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: RunMode = RUN_TO_COMPLETION,
) -> DataFrame:
    """Alert when a group's consecutive login failures exceed its rule's limit at a deadline.

    Each login is evaluated against the rules active at its arrival. A run's first failure sets the
    limit and a deadline, which still applies after the run ends or the rule is deleted. Writes and
    returns ``alerts``; malformed lines, late logins and invalid changes go to ``set_aside``.
    """
    folder = resolve_output_folder(spark, output)
    alerts = RuleAlerts(spark, folder, run)
    topics = {
        "login_log": login_stream(spark, source),
        "login_rule": rule_stream(spark, source),
    }
    consume(source, topics, alerts.apply, folder, run)
    return alerts.results.read()


def rule_fanout_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: RunMode = RUN_TO_COMPLETION,
) -> DataFrame:
    """Key each login by every rule active at its arrival; writes and returns ``keyed_logins``.

    A change that is delivered late rekeys the logins since its arrival time, for that rule only.
    """
    folder = resolve_output_folder(spark, output)
    rules = RuleLog(spark, folder)
    logins = KeyedTable(
        spark, f"{folder}/logins", f"{LOGINS_SCHEMA}, arrival bigint", times=["arrival"]
    )
    path = f"{folder}/keyed_logins"
    table = KeyedTable(
        spark, path, KEYED_LOGINS_SCHEMA, ["msg_id", "rule_id"], times=["arrival"]
    )
    results = PendingResults("keyed_logins", table, ["login_log"], 0, run)

    def process_batch(batch: Batch) -> None:
        if not logins.has_applied(batch.number):
            changes = rules.key(batch.messages["login_log"], batch)
            if rekeyed := rules.rekey(logins, batch):
                before, after = rekeyed
                changes = table.differences(before, after.unionByName(changes))
            results.update(batch, changes)
            batch.store("login_log", logins)
        if batch.sizes["login_rule"]:
            batch.store("login_rule", rules.table)

    login_events = login_stream(spark, source, punctual=False).withColumn(
        "arrival", arrival_ms()
    )
    topics = {"login_log": login_events, "login_rule": rule_stream(spark, source)}
    consume(source, topics, process_batch, folder, run)
    return results.read().drop("arrival")


def rule_table_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: RunMode = RUN_TO_COMPLETION,
) -> DataFrame:
    """Upsert the rule topic into ``rules``, seeded with the current rules from ``rule_changes``.

    Deleted rules are kept as tombstones so that an older change delivered out of order cannot
    restore them. Returns the active rules; invalid lines go to ``set_aside``.
    """
    folder = resolve_output_folder(spark, output)
    rule_cols = ("rule_id", "grouping_keys", "duration_s", "max_times")
    initial_rules = (
        build_rule_versions(read_table(spark, source, "rule_changes"))
        .filter("valid_to IS NULL")
        .selectExpr(
            *rule_cols,
            "'rule_changes' AS set_by",
            "valid_from AS set_at",
            "version_id AS msg_id",
            "false AS deleted",
        )
    )
    table = KeyedTable(spark, f"{folder}/rules", RULE_ROWS_SCHEMA, ["rule_id"], lit(0))
    table.start_from(initial_rules)

    def get_latest_rules(stored: DataFrame, updates: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy("rule_id").orderBy(
            desc(col("set_by") == "login_rule"), desc("set_at"), desc("msg_id")
        )
        ranked = stored.unionByName(updates).withColumn(
            "age", row_number().over(newest_first)
        )
        return ranked.filter("age = 1").drop("age")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        save(unreadable(batch_df), f"{folder}/set_aside/batch={batch_id}")
        changes = filter_readable(batch_df).select(
            *rule_cols,
            lit("login_rule").alias("set_by"),
            col("arrived_at").alias("set_at"),
            "msg_id",
            is_delete().alias("deleted"),
        )
        table.rewrite(lambda stored: get_latest_rules(stored, changes), batch_id)

    for_each_batch(rule_stream(spark, source), upsert_batch, folder, run)
    return table.read().filter("NOT deleted").drop("msg_id", "deleted")
