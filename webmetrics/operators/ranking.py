"""Ordering operators that stay distributed: top-k per group, dense row ids.

Neither operator sends a whole group, or the whole table, to one task:

- :func:`top_k_per_group` ranks inside salted sub-groups first, keeps k rows
  of each, then ranks the survivors, so a hot group contributes at most
  ``k * salt_buckets`` rows to its final window.
- :func:`dense_row_id` stores the table in sorted ranges and numbers rows by
  their place there, so no window spans the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from webmetrics.storage import work_dir

DEFAULT_SALT_BUCKETS = 64


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_cols: Sequence[str],
    rank_name: str = "rank",
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order), with ``rank_name``.

    ``salt_cols`` identify a row within its group; their hash spreads a group
    over ``salt_buckets`` sub-groups for the first ranking pass.
    """
    salt = F.abs(F.xxhash64(*salt_cols)) % salt_buckets
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_r", "_salt")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank_name, F.row_number().over(final)).where(F.col(rank_name) <= k)


def dense_row_id(
    spark: SparkSession,
    df: DataFrame,
    order_col: str,
    name: str = "row_id",
    rows_per_range: int = 2_000_000,
) -> DataFrame:
    """Prepend a zero-based dense ``name`` numbering rows by ``order_col`` (unique, non-null).

    Rows are written once, each file holding one sorted range of about ``rows_per_range`` rows however large the table
    is.  A row's number is its place in its file plus the rows of the files before, so nothing is sorted or counted
    again but one row a file.
    """
    n = df.count()
    path = work_dir(spark, "row_ranges")
    ranges = df.repartitionByRange(max(1, -(-n // rows_per_range)), order_col).sortWithinPartitions(order_col)
    ranges.write.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_place")
    )
    files = stored.groupBy("_file").agg(F.count("*").alias("_n"), F.min(order_col).alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1))
    offsets = files.select("_file", F.coalesce(before, F.lit(0)).alias("_offset"))
    return stored.join(offsets, "_file").select((F.col("_offset") + F.col("_place")).alias(name), *df.columns)
