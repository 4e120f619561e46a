"""Keyed tables maintained by merging batches of candidate rows.

A keyed table is a folder of immutable *deltas*, one per merged batch
(``<table>/delta=<batch id>-<attempt>``).  Merging a batch appends its
candidates as a new delta and never rewrites or removes an existing one;
reading the table keeps, per key, the winner by a fixed ordering (see
:func:`webmetrics.operators.dedupe.latest_by`).  Because the winner is a
maximum, merging is idempotent and order-free: replaying a batch (which adds
an identical delta), merging batches in another order, or re-running after a
stop all read back the same table.  A batch written by a job that failed
before its commit leaves no visible files.  Writes cost the size of
the batch, not of the table; reads are one aggregation with map-side
combining.

So that reads don't slow down with the number of batches, a merge that finds
many deltas folds them into one (:func:`fold_deltas`).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from webmetrics.storage import glob_paths, path_exists

#: Deltas from which a merge folds them into one.
MOST_DELTAS = 16


def delta_path(table_path: str, batch_id: str | int) -> str:
    return f"{table_path.rstrip('/')}/delta={batch_id}-{uuid.uuid4().hex}"


def append_delta(df: DataFrame, table_path: str, batch_id: str | int | None = None) -> str:
    """Write one batch of candidates as a new delta of the table."""
    path = delta_path(table_path, "batch" if batch_id is None else batch_id)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_deltas(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """All candidate rows of a keyed table (empty with ``schema`` when nothing was merged yet)."""
    deltas = current_deltas(spark, table_path)
    return spark.read.schema(schema).parquet(*deltas) if deltas else spark.createDataFrame([], schema)


def current_deltas(spark: SparkSession, table_path: str) -> list[str]:
    """Paths of the table's deltas, without those that were folded into another."""
    table_path = table_path.rstrip("/")
    deltas = glob_paths(spark, f"{table_path}/delta=*")
    if not path_exists(spark, f"{table_path}/folded/_SUCCESS"):
        return deltas
    folded = {row.delta for row in spark.read.schema("delta string").parquet(f"{table_path}/folded").collect()}
    return [path for path in deltas if path.rsplit("/", 1)[1] not in folded]


def fold_deltas(
    spark: SparkSession, table_path: str, schema: T.StructType, reduce: Callable[[DataFrame], DataFrame], most: int = MOST_DELTAS
) -> None:
    """Write ``reduce`` of all finished deltas as one new delta when there are ``most`` or more.

    ``reduce`` must leave what a read of the table gives unchanged.  The old deltas stay on disk for readers that
    have begun, and are listed as folded once the new one is complete.  A stop in between leaves rows twice, which
    changes no read, and so does a batch that another job adds meanwhile.
    """
    finished = [path for path in current_deltas(spark, table_path) if path_exists(spark, f"{path}/_SUCCESS")]
    if len(finished) < most:
        return
    append_delta(reduce(spark.read.schema(schema).parquet(*finished)), table_path, "folded")
    names = [(path.rsplit("/", 1)[1],) for path in finished]
    spark.createDataFrame(names, "delta string").coalesce(1).write.mode("append").parquet(f"{table_path.rstrip('/')}/folded")


def merge_new_files(spark: SparkSession, source: str, table_path: str, merge: Callable[[DataFrame], None]) -> int:
    """Apply ``merge`` to the files of the landed table at ``source`` that no earlier run merged; return their number.

    A file that changed counts as new.  Files are noted as merged afterwards, so a run that stops in between merges
    them again, which leaves the table as it is.
    """
    noted = f"{table_path.rstrip('/')}/merged_files"
    files = spark.read.format("binaryFile").load(source).select("path", "modificationTime", "length")
    if path_exists(spark, f"{noted}/_SUCCESS"):
        files = files.join(spark.read.schema(files.schema).parquet(noted), files.columns, "left_anti")
    new = files.collect()  # the driver lists a table's files anyway to read them
    if new:
        merge(spark.read.schema(spark.read.parquet(source).schema).parquet(*(file.path for file in new)))
        spark.createDataFrame(new, files.schema).coalesce(1).write.mode("append").parquet(noted)
    return len(new)


def compact_into(winners: DataFrame, new_table_path: str) -> str:
    """Start a new keyed table whose first delta holds the current winners of an old one.

    Reading a keyed table merges all of its deltas, so its cost grows with the
    number of merged batches.  Compaction writes the winners once into a new
    table (a new path; the old table is left as it is), after which new
    batches merge into the new table and reads touch one compacted delta plus
    the batches since.
    """
    return append_delta(winners, new_table_path, "compacted")
