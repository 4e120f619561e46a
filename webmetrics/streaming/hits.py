"""Streaming jobs over raw hits: a clean hits table and hourly traffic.

Hits may land weeks late and may land twice, so neither job uses a
watermark that would drop late rows: the deduplication state keeps every
``hit_id`` seen (in RocksDB, so it spills to disk and is checkpointed), and
restarting from the checkpoint neither loses nor repeats a hit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from webmetrics.functions import dates
from webmetrics.operators.dedupe import latest_by
from webmetrics.operators.upsert import append_delta, read_deltas
from webmetrics.sources.tables import TRAFFIC_HITS, table_path
from webmetrics.storage import table_dir
from webmetrics.streaming.source import read_stream, use_disk_backed_state

HOURLY_COLUMNS = ["site_id", "hour_start", "hits", "visitors", "sessions", "transactions", "item_revenue"]


def dedupe_hits(stream: DataFrame) -> DataFrame:
    """Each hit once, however late it lands (stateful, no watermark)."""
    return stream.dropDuplicates(["hit_id"])


def run_clean_hits_stream(spark: SparkSession, folder: str, out_path: str, checkpoint_path: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Append every new distinct hit to the clean hits table at ``out_path`` until the input is drained."""
    use_disk_backed_state(spark)
    hits = dedupe_hits(read_stream(spark, folder, TRAFFIC_HITS, max_files_per_trigger))
    query = (
        hits.writeStream.format("parquet").outputMode("append")
        .option("path", out_path).option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def run_stream_traffic_hits_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The clean hits table after the landed files that are new since the last run."""
    base = table_dir(spark, "clean_hits", table_path(folder, TRAFFIC_HITS))
    run_clean_hits_stream(spark, folder, f"{base}/table", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/table")


def _valid_hits(stream: DataFrame) -> DataFrame:
    """Hits with a 12-digit time of an hour that exists, whatever its minute, and that ``hour``."""
    value = F.col("dateHourMinute")
    hour = F.when(value.rlike(dates.DATE_HOUR_MINUTE_PATTERN), F.substring(value, 1, 10))
    return stream.withColumn("hour", hour).where(dates.parse_date_hour_date(F.col("hour")).isNotNull())


def _hits_by_hour(stream: DataFrame) -> DataFrame:
    """Valid hits with their ``hour`` as a number, which takes less room than text in every shuffled row and in the state."""
    return _valid_hits(stream).withColumn("hour", F.col("hour").cast("bigint"))


def hourly_hit_totals(stream: DataFrame) -> DataFrame:
    """Running hits, sessions, transactions and revenue per site and hour over distinct hits."""
    distinct = dedupe_hits(_hits_by_hour(stream))
    return distinct.groupBy("site_id", "hour").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum(F.coalesce("sessions", F.lit(0.0))).alias("sessions"),
        F.sum(F.coalesce("transactions", F.lit(0.0))).alias("transactions"),
        F.sum(F.coalesce("itemRevenue", F.lit(0.0))).alias("item_revenue"),
    )


def hourly_visitor_counts(stream: DataFrame) -> DataFrame:
    """Running distinct visitors per site and hour: each visitor counted the first time it appears in that hour."""
    firsts = _hits_by_hour(stream).where(F.col("clientId").isNotNull()).dropDuplicates(["site_id", "hour", "clientId"])
    return firsts.groupBy("site_id", "hour").agg(F.count(F.lit(1)).alias("visitors"))


def _hour_start(hour: F.Column) -> F.Column:
    """Timestamp of a ``yyyyMMddHH`` number."""
    hour = F.lpad(hour.cast("string"), 10, "0")
    return F.make_timestamp_ntz(
        F.substring(hour, 1, 4).cast("int"), F.substring(hour, 5, 2).cast("int"), F.substring(hour, 7, 2).cast("int"),
        F.substring(hour, 9, 2).cast("int"), F.lit(0), F.lit(0),
    )


_TOTALS_SCHEMA = T.StructType([
    T.StructField("site_id", T.StringType()), T.StructField("hour", T.LongType()),
    T.StructField("hits", T.LongType()), T.StructField("sessions", T.DoubleType()),
    T.StructField("transactions", T.DoubleType()), T.StructField("item_revenue", T.DoubleType()),
    T.StructField("_epoch", T.LongType()),
])
_VISITORS_SCHEMA = T.StructType([
    T.StructField("site_id", T.StringType()), T.StructField("hour", T.LongType()),
    T.StructField("visitors", T.LongType()), T.StructField("_epoch", T.LongType()),
])


def read_hourly_traffic(spark: SparkSession, table_path: str) -> DataFrame:
    """The hourly table: per site and hour, the latest running totals and visitor count."""
    key = ["site_id", "hour"]
    totals = latest_by(read_deltas(spark, f"{table_path}/totals", _TOTALS_SCHEMA), key, ["_epoch"],
                       ["hits", "sessions", "transactions", "item_revenue"])
    visitors = latest_by(read_deltas(spark, f"{table_path}/visitors", _VISITORS_SCHEMA), key, ["_epoch"], ["visitors"])
    joined = totals.join(visitors, key, "left")
    return joined.select(
        "site_id", _hour_start(F.col("hour")).alias("hour_start"), "hits",
        F.coalesce("visitors", F.lit(0)).alias("visitors"), "sessions", "transactions", "item_revenue",
    )


def _start_updates(updates: DataFrame, table_path: str, checkpoint_path: str) -> StreamingQuery:
    def sink(batch: DataFrame, epoch: int) -> None:
        append_delta(batch.withColumn("_epoch", F.lit(epoch).cast("bigint")), table_path, epoch)

    return (
        updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
        .foreachBatch(sink).trigger(availableNow=True).start()
    )


def run_hourly_traffic_stream(spark: SparkSession, folder: str, table_path: str, checkpoint_path: str,
                              max_files_per_trigger: int | None = None) -> None:
    """Maintain the hourly table at ``table_path`` from the hits stream until the input is drained.

    Two streaming aggregations run side by side, one over distinct hits and
    one over first sightings of a visitor in an hour; each micro-batch writes
    the hours it changed as a delta tagged with its batch id, and a read keeps
    each hour's latest update.
    """
    use_disk_backed_state(spark)
    stream = read_stream(spark, folder, TRAFFIC_HITS, max_files_per_trigger)
    running = [
        _start_updates(hourly_hit_totals(stream), f"{table_path}/totals", f"{checkpoint_path}/totals"),
        _start_updates(hourly_visitor_counts(stream), f"{table_path}/visitors", f"{checkpoint_path}/visitors"),
    ]
    for query in running:
        query.awaitTermination()


def run_stream_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly table after the landed files that are new since the last run."""
    # The name goes with the columns of the streams' state: a checkpoint with other columns can't be resumed.
    base = table_dir(spark, "hourly_traffic_2", table_path(folder, TRAFFIC_HITS))
    run_hourly_traffic_stream(spark, folder, f"{base}/table", f"{base}/_checkpoint")
    return read_hourly_traffic(spark, f"{base}/table")
