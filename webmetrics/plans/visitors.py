"""Reports that follow visitors over time: the channel that first brought them, and whether they come back.

A visitor is a client id on one site.  Hits count by when they happened, however late they landed.  Visits are first
summed per visitor and channel, or visitor and month, so no task ever holds all hits of a visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from webmetrics.functions import dates, hits as H
from webmetrics.operators.dedupe import distinct_copies
from webmetrics.sources.tables import TRAFFIC_HITS, read_table


def _of_known_visitors(hits: DataFrame) -> DataFrame:
    """Hits of known visitors at a valid time, copies included."""
    day = dates.parse_date_hour_minute_date(F.col("dateHourMinute"))
    return hits.where(F.col("clientId").isNotNull() & day.isNotNull())


def _visits(hits: DataFrame, columns: list) -> DataFrame:
    """Distinct hits of known visitors at a valid time."""
    return distinct_copies(_of_known_visitors(hits), ["hit_id", "site_id", "clientId", *columns])


def revenue_by_first_channel(hits: DataFrame) -> DataFrame:
    """Visitors, sessions, transactions and revenue per site, credited to the channel of each visitor's first hit.

    ``same_channel_revenue`` is the part of the revenue from hits that came through that same channel.
    """
    channel = F.col("sessionSourceMedium")
    visits = _visits(
        hits,
        ["dateHourMinute", H.source_of(channel).alias("source"), H.medium_of(channel).alias("medium"), "sessions",
         "transactions", "itemRevenue"],
    )
    per_channel = visits.groupBy("site_id", "clientId", "source", "medium").agg(
        F.min(F.struct("dateHourMinute", "hit_id")).alias("first_hit"),
        F.sum(H.zero_if_null(F.col("sessions"))).alias("sessions"),
        F.sum(H.zero_if_null(F.col("transactions"))).alias("transactions"),
        F.sum(H.zero_if_null(F.col("itemRevenue"))).alias("item_revenue"),
    )
    # The smallest struct is that of the channel with the first hit, and so holds what this channel earned itself.
    per_visitor = per_channel.groupBy("site_id", "clientId").agg(
        F.min(F.struct("first_hit", "source", "medium", "item_revenue")).alias("first"),
        *(F.sum(c).alias(c) for c in ("sessions", "transactions", "item_revenue")),
    )
    return per_visitor.groupBy(
        "site_id", F.col("first.source").alias("first_user_source"), F.col("first.medium").alias("first_user_medium")
    ).agg(
        F.count("*").alias("visitors"),
        *(F.sum(c).alias(c) for c in ("sessions", "transactions", "item_revenue")),
        F.sum("first.item_revenue").alias("same_channel_revenue"),
    )


def run_revenue_by_first_channel(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_first_channel(read_table(spark, folder, TRAFFIC_HITS))


def visitor_retention(hits: DataFrame) -> DataFrame:
    """How many visitors of each month's newcomers are back after 0, 1, 2 and more months, and what they buy then.

    Every cohort has a row for each month up to the site's last one, also where nobody came back.
    """
    month = F.trunc(dates.parse_date_hour_minute_date(F.col("dateHourMinute")), "month")
    visits = _visits(hits, [month.alias("month"), "transactions", "itemRevenue"])
    active = visits.groupBy("site_id", "clientId", "month").agg(
        F.sum(H.zero_if_null(F.col("transactions"))).alias("transactions"),
        F.sum(H.zero_if_null(F.col("itemRevenue"))).alias("item_revenue"),
    )
    # Copies of a hit don't change the first month, so this needs no distinct hits.
    first = _of_known_visitors(hits).groupBy("site_id", "clientId").agg(F.min(month).alias("cohort_month"))
    seen = active.join(first, ["site_id", "clientId"]).groupBy(
        "site_id", "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    ).agg(F.count("*").alias("visitors"), *(F.sum(c).alias(c) for c in ("transactions", "item_revenue")))
    # From here on a site has a row for each pair of months at most. Each row also gives the months up to the next one.
    cohort = Window.partitionBy("site_id", "cohort_month").orderBy("months_since")
    last = F.max(F.expr("add_months(cohort_month, months_since)")).over(Window.partitionBy("site_id"))
    months_left = F.months_between("_last", "cohort_month").cast("int")
    filled = seen.withColumn("_last", last).select(
        "*",
        F.first("visitors").over(cohort).alias("cohort_visitors"),
        F.coalesce(F.lead("months_since").over(cohort) - 1, months_left).alias("_until"),
    ).withColumn("_month", F.explode(F.sequence("months_since", "_until")))
    measures = ("visitors", "transactions", "item_revenue")
    filled = filled.withColumns({c: F.when(F.col("_month") == F.col("months_since"), F.col(c)) for c in measures})
    return filled.fillna(0, ["visitors"]).fillna(0.0, ["transactions", "item_revenue"]).select(
        "site_id", "cohort_month", F.col("_month").alias("months_since"), "cohort_visitors", "visitors",
        (F.col("visitors") / F.col("cohort_visitors")).alias("retention"), "transactions", "item_revenue",
    )


def run_visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    return visitor_retention(read_table(spark, folder, TRAFFIC_HITS))
