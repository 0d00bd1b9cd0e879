"""Run the hot-page and failed-login jobs in one stream and publish to an external store."""

from pyspark.sql import DataFrame, SparkSession

from logwarden import files, schemas
from logwarden.scratch import resolve_output_folder
from logwarden.sinks.file_store import FileStore
from logwarden.sinks.store import Store
from logwarden.sources.tables import Source
from logwarden.streaming.batches import Batch, consume
from logwarden.streaming.hot_pages import HotPages
from logwarden.streaming.inputs import login_stream, request_stream
from logwarden.streaming.login_fails import LoginWarnings
from logwarden.streaming.runner import RUN_TO_COMPLETION, RunMode


def store_publish_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: RunMode = RUN_TO_COMPLETION,
    store: str | None = None,
) -> DataFrame:
    """Publish the latest ranking and the failed-login flags to a key-value store read by a website.

    The store is a :class:`FileStore` at the path ``store``, which defaults to ``published`` in the
    output folder. Only changed entries are published. Returns the store's entries, including
    expired ones. The output folder also holds the tables of the hot-page and failed-login jobs.
    """
    folder = resolve_output_folder(spark, output)
    publish_path = str(store or f"{folder}/published")
    external_store = FileStore(files.get_qualified_uri(spark, publish_path))
    external_store.publish([])
    internal_store = Store(spark, f"{folder}/store", external_store.publish)
    jobs = HotPages(spark, folder, internal_store, run), LoginWarnings(
        spark, folder, internal_store, run
    )

    def process_batch(batch: Batch) -> None:
        for job in jobs:
            job.apply(batch)

    topics = {
        "req_log": request_stream(spark, source),
        "login_log": login_stream(spark, source),
    }
    consume(source, topics, process_batch, folder, run)
    return (
        spark.read.schema(schemas.STORE_ENTRIES_SCHEMA)
        .json(publish_path)
        .filter("store_value IS NOT NULL")
    )
