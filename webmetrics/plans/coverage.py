"""Date coverage of the landed sources: which days have data, per site and source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmetrics.functions import dates
from webmetrics.plans.search import all_landed_rows
from webmetrics.sources.tables import SEARCH_PAGES, TRAFFIC_HITS, read_table

ANALYTICS = "analytics"
SEARCH = "search"
AS_OF = dt.date(2025, 1, 1)
# Look-back windows in days, ending yesterday.
LOOKBACK_DAYS = {ANALYTICS: 1500, SEARCH: 500}


def source_dates(hits: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Distinct (site_id, source, record_date) with data."""
    a = hits.where(F.col("dateHourMinute").rlike(dates.DATE_HOUR_MINUTE_PATTERN)).select(
        "site_id", F.lit(ANALYTICS).alias("source"), dates.date_of_minute(F.col("dateHourMinute")).alias("record_date")
    )
    rows = all_landed_rows(search_pages).where(F.array_contains("dimensions", "date"))
    s = rows.select("site_id", F.lit(SEARCH).alias("source"), dates.parse_iso_date(F.col("raw_date")).alias("record_date"))
    return a.unionByName(s).where(F.col("record_date").isNotNull()).distinct()


def date_coverage(days: DataFrame) -> DataFrame:
    """Per site and source: date count, first and last date, span, coverage and a label."""
    agg = days.groupBy("site_id", "source").agg(
        F.count(F.lit(1)).alias("n_dates"), F.min("record_date").alias("min_date"), F.max("record_date").alias("max_date")
    )
    span = F.datediff("max_date", "min_date")
    one = span == 0
    with_days = agg.withColumn("days", F.when(one, F.lit(1)).otherwise(span).cast("int"))
    coverage = F.when(one, F.lit(1.0)).otherwise(F.col("n_dates") / F.col("days"))
    pct = F.bround(coverage * 100, 0).cast("bigint")
    label = F.when(one, F.col("min_date").cast("string")).otherwise(
        F.format_string("%s to %s (%d%%)", F.col("min_date").cast("string"), F.col("max_date").cast("string"), pct)
    )
    return with_days.select("site_id", "source", "n_dates", "min_date", "max_date", "days", coverage.alias("coverage"), label.alias("label"))


def run_date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return date_coverage(source_dates(read_table(spark, folder, TRAFFIC_HITS), read_table(spark, folder, SEARCH_PAGES)))


def available_dates(days: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Sorted dates with data per site and source, within each source's look-back window ending yesterday."""
    end = as_of - dt.timedelta(days=1)
    window = None
    for source, back in LOOKBACK_DAYS.items():
        cond = (F.col("source") == source) & F.col("record_date").between(F.lit(end - dt.timedelta(days=back)), F.lit(end))
        window = cond if window is None else window | cond
    return days.where(window).orderBy("site_id", "source", "record_date")


def run_available_dates(spark: SparkSession, folder: str) -> DataFrame:
    return available_dates(source_dates(read_table(spark, folder, TRAFFIC_HITS), read_table(spark, folder, SEARCH_PAGES)))
