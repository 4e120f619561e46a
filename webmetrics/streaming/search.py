"""Streaming ingest of landed search pages into the daily search fact table.

Each micro-batch merges its pages into the keyed daily table as one delta
named by the batch id.  The merge keeps, per key, the latest fetch, so pages
landing late (even after newer fetches of the same report) never overwrite
newer values, and a batch replayed after a restart replaces its own delta.
The file source's checkpoint records which files were processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webmetrics.plans.search import merge_search_daily, read_search_daily
from webmetrics.sources.tables import SEARCH_PAGES, table_path
from webmetrics.storage import table_dir
from webmetrics.streaming.source import read_stream


def run_search_daily_stream(spark: SparkSession, folder: str, table_path: str, checkpoint_path: str,
                            max_files_per_trigger: int | None = None) -> None:
    pages = read_stream(spark, folder, SEARCH_PAGES, max_files_per_trigger)

    def sink(batch: DataFrame, epoch: int) -> None:
        merge_search_daily(batch, table_path, epoch)

    query = (
        pages.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(sink).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def run_stream_search_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table after the landed files that are new since the last run."""
    base = table_dir(spark, "search_daily_stream", table_path(folder, SEARCH_PAGES))
    run_search_daily_stream(spark, folder, f"{base}/table", f"{base}/_checkpoint")
    return read_search_daily(spark, f"{base}/table")
