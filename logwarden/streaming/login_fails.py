"""Streaming failed-login warnings. Malformed and late lines are quarantined in ``set_aside``."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logwarden.operators.flags import filter_currently_flagged
from logwarden.operators.lateness import LOGIN_WATERMARK_DELAY
from logwarden.operators.runs import FOREVER, FailRuns
from logwarden.operators.sequences import SEQUENCE_SPAN, guessed_passwords
from logwarden.scratch import materialize, resolve_output_folder
from logwarden.sinks.keyed_table import DELETED, KeyedTable, hash_buckets
from logwarden.sinks.store import FLAG_TTL, Publisher, Store
from logwarden.sinks.warnings import update_flags, warning_rows, warning_table
from logwarden.sources.tables import Source
from logwarden.streaming.batches import Batch, PendingResults, consume
from logwarden.streaming.inputs import login_history, login_stream, request_stream
from logwarden.streaming.run_history import Revision, RunHistory
from logwarden.streaming.runner import RUN_TO_COMPLETION, RunMode, run_concurrently
from logwarden.streaming.stretches import AffectedPeriods

GUESSES_SCHEMA = (
    "msg_id bigint, user_id bigint, success_ip string, success_time bigint, "
    "first_fail_time bigint, same_ip boolean"
)
OPEN_RUNS_SCHEMA = "user_id bigint, n_fails bigint, first_fail_time bigint, last_fail_time bigint, last_ip string"
USER_REQUESTS_SCHEMA = "msg_id bigint, user_id bigint, timest bigint, req_uri string"
FLAGGED_REQUESTS_SCHEMA = f"{USER_REQUESTS_SCHEMA}, alert_time bigint"

_RUN_SEGMENTS_SCHEMA = (
    "user_id bigint, event_time bigint, msg_id bigint, ip string, fails bigint, "
    "run struct<first_fail_time: bigint>"
)


class LoginWarnings:
    """Incrementally maintains ``warnings`` and their flags in the store from the login topic."""

    def __init__(self, spark: SparkSession, folder: str, store: Store, run: RunMode):
        self._table = warning_table(spark, folder)
        self._logins = login_history(spark, folder)
        self._store = store
        self.results = PendingResults(
            "warnings", self._table, ["login_log"], LOGIN_WATERMARK_DELAY, run
        )

    def apply(self, batch: Batch) -> None:
        """Process one micro-batch."""
        unapplied_batch = batch.new_to(self._logins)
        unapplied_batch.store(
            "login_log", self._logins, after=lambda: self._revise(unapplied_batch)
        )

    def _revise(self, batch: Batch) -> None:
        changes_df = materialize(
            _sequence_changes(batch, self._logins, self._table, warning_rows)
        )
        cutoff_time = self.results.due_before(batch)
        sync_flags = partial(
            update_flags, self._store, self._table, changes_df, cutoff_time
        )
        self.results.update(batch, changes_df, after=sync_flags)


def login_fail_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: RunMode = RUN_TO_COMPLETION,
    strict: bool = False,
    publisher: Publisher | None = None,
) -> DataFrame:
    """Warn on three consecutive failures within thirty seconds and flag the user for two minutes.

    Writes and returns ``warnings``, and maintains the flags in ``store``. A warning invalidated by
    an out-of-order login is retracted along with its flag. With ``strict``, a malformed line fails
    the job before any of its micro-batch is applied.
    """
    folder = resolve_output_folder(spark, output)
    warnings = LoginWarnings(
        spark, folder, Store(spark, f"{folder}/store", publisher), run
    )
    consume(
        source,
        {"login_log": login_stream(spark, source)},
        warnings.apply,
        folder,
        run,
        strict,
    )
    return warnings.results.read()


def fails_then_success_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: RunMode = RUN_TO_COMPLETION,
) -> DataFrame:
    """Warn when a success directly follows three failures, which suggests a guessed password.

    Writes and returns ``warnings``.
    """
    folder = resolve_output_folder(spark, output)
    logins = login_history(spark, folder)
    table = KeyedTable(
        spark, f"{folder}/warnings", GUESSES_SCHEMA, ["msg_id"], times=["success_time"]
    )
    results = PendingResults(
        "warnings", table, ["login_log"], LOGIN_WATERMARK_DELAY, run
    )

    def process_batch(batch: Batch) -> None:
        if not logins.has_applied(batch.number):
            results.update(
                batch, _sequence_changes(batch, logins, table, guessed_passwords)
            )
            batch.store("login_log", logins)

    consume(
        source, {"login_log": login_stream(spark, source)}, process_batch, folder, run
    )
    return results.read()


def open_fail_runs_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: RunMode = RUN_TO_COMPLETION,
) -> DataFrame:
    """Track users whose latest login failed in ``open_runs``; any other outcome deletes the row."""
    folder = resolve_output_folder(spark, output)
    keys = ["user_id"]
    logins = login_history(spark, folder)
    history = RunHistory(spark, folder, keys, _RUN_SEGMENTS_SCHEMA)
    table = KeyedTable(
        spark, f"{folder}/open_runs", OPEN_RUNS_SCHEMA, keys, hash_buckets("user_id")
    )

    def process_batch(batch: Batch) -> None:
        if logins.has_applied(batch.number) or not batch.sizes["login_log"]:
            return
        new_logins_df = batch.messages["login_log"]
        revision = (
            Revision(keys) if logins.is_blank else Revision.of(keys, new_logins_df)
        )
        fail_runs = FailRuns.of(
            revision.read(logins, "event_time").unionByName(new_logins_df),
            keys,
            keep=["ip"],
        )
        (latest_df,), save_states = history.follow(
            revision, fail_runs, col("until") == FOREVER
        )
        changes_df = latest_df.selectExpr(
            "user_id",
            "fails AS n_fails",
            "run.first_fail_time",
            "event_time AS last_fail_time",
            "ip AS last_ip",
            f"NOT in_run AS {DELETED}",
        )
        run_concurrently(save_states, lambda: table.upsert(changes_df))
        batch.store("login_log", logins)

    consume(
        source, {"login_log": login_stream(spark, source)}, process_batch, folder, run
    )
    return table.read()


def flagged_requests_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: RunMode = RUN_TO_COMPLETION,
) -> DataFrame:
    """Report the requests that a user makes while flagged for failed logins.

    A request is stored once and re-evaluated only if a warning for its user changes. It is due once
    both topics have advanced past its timestamp. Writes and returns ``flagged_requests``.
    """
    folder = resolve_output_folder(spark, output)
    topics = {
        "login_log": login_stream(spark, source),
        "req_log": request_stream(spark, source, "user_id", punctual=True),
    }
    logins = login_history(spark, folder)
    warnings = warning_table(spark, folder)
    requests = KeyedTable(
        spark, f"{folder}/requests", USER_REQUESTS_SCHEMA, times=["timest"]
    )
    path = f"{folder}/flagged_requests"
    table = KeyedTable(
        spark, path, FLAGGED_REQUESTS_SCHEMA, ["msg_id"], times=["timest"]
    )
    results = PendingResults(
        "flagged_requests", table, list(topics), LOGIN_WATERMARK_DELAY, run
    )

    def process_batch(batch: Batch) -> None:
        if not logins.has_applied(batch.number):
            changes_df = materialize(
                _sequence_changes(batch, logins, warnings, warning_rows)
            )
            affected_periods = AffectedPeriods(
                changes_df, ["user_id"], "last_fail_time", FLAG_TTL
            )
            new_requests_df = batch.messages["req_log"].drop("arrived_at")
            candidates_df = affected_periods.read(requests, after=1).unionByName(
                new_requests_df
            )
            relevant_warnings_df = (
                AffectedPeriods(candidates_df, ["user_id"], "timest", FLAG_TTL)
                .read(warnings, before=1)
                .join(changes_df, "msg_id", "left_anti")
                .unionByName(changes_df.filter(f"NOT {DELETED}").drop(DELETED))
            )
            flagged_df = filter_currently_flagged(
                candidates_df, "timest", relevant_warnings_df
            )
            results.update(
                batch,
                table.differences(affected_periods.read(table, after=1), flagged_df),
            )
            warnings.upsert(changes_df)
            batch.store("login_log", logins)
        batch.store("req_log", requests)

    consume(source, topics, process_batch, folder, run)
    return results.read()


def _sequence_changes(
    batch: Batch,
    logins: KeyedTable,
    match_table: KeyedTable,
    find_matches: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute a batch's changes to a table of matched sequences shorter than ``SEQUENCE_SPAN``.

    With time bucketed into periods of that length, a login affects only its user's matches that end
    in the same period or the next. Those matches start no earlier than the previous period.
    """
    new_logins_df = batch.messages["login_log"]
    affected_periods = AffectedPeriods(
        new_logins_df, ["user_id"], "event_time", SEQUENCE_SPAN
    )
    matches_df = find_matches(
        affected_periods.read(logins, before=1, after=1).unionByName(new_logins_df)
    )
    if not logins.is_blank:
        matches_df = affected_periods.keep(matches_df, match_table.times[0], after=1)
    return match_table.differences(
        affected_periods.read(match_table, after=1), matches_df
    )
