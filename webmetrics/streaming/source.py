"""Streaming reads of landed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from webmetrics.sources.tables import table_path
from webmetrics.storage import is_local_path, local_path

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a landed table.

    Landed tables are normally folders that keep receiving files.  A table
    that is a single file is read through a one-file glob of its name.
    """
    if is_local_path(path) and os.path.isfile(local_path(path)):
        head, name = os.path.split(path)
        return os.path.join(head, f"[{name[0]}]{name[1:]}")
    return path


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landed table's files with the table's own schema."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB: the dedupe state holds one entry per hit ever seen."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
