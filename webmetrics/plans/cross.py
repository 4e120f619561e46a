"""Reports that join sources: search performance next to analytics traffic.

Normalising both sources to the same landing-page path and alpha-3 country
is what lets them line up.  Each side is aggregated to the join key first, so
the join sees one row per key and side and cannot multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webmetrics.functions import dates, hits as H
from webmetrics.operators.dedupe import distinct_copies, latest_by
from webmetrics.operators.joins import null_safe_join
from webmetrics.plans.inspection import index_candidates
from webmetrics.plans.search_daily import daily_facts
from webmetrics.plans.traffic import landing_page, traffic_report, with_country_iso3, write_partitioned
from webmetrics.sources.search import search_rows
from webmetrics.sources.tables import COUNTRY_CODES, INSPECTION_PAGES, SEARCH_PAGES, TRAFFIC_HITS, read_table
from webmetrics.storage import checkpoint_dir, work_dir

JOIN_KEY = ["site_id", "country_iso_code", "landing_page"]


def search_vs_analytics(search: DataFrame, report: DataFrame) -> DataFrame:
    """Clicks and impressions next to sessions and item revenue per site, country and landing page."""
    s = search.groupBy(*JOIN_KEY).agg(F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"))
    a = report.groupBy(*JOIN_KEY).agg(F.sum("sessions").alias("sessions"), F.sum("item_revenue").alias("item_revenue"))
    joined = null_safe_join(s, a, JOIN_KEY)
    return joined.select(*JOIN_KEY, *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ["clicks", "impressions", "sessions", "item_revenue"]])


def run_join_search_analytics(spark: SparkSession, folder: str) -> DataFrame:
    report = traffic_report(read_table(spark, folder, TRAFFIC_HITS), read_table(spark, folder, COUNTRY_CODES))
    return search_vs_analytics(search_rows(read_table(spark, folder, SEARCH_PAGES)), report)


# ---------------------------------------------------------------- revenue by query

def _is_google_organic() -> Column:
    channel = F.col("sessionSourceMedium")
    return H.is_google_organic(H.source_of(channel), H.medium_of(channel))


def revenue_by_query(facts: DataFrame, hits: DataFrame, country_codes: DataFrame) -> DataFrame:
    """What each search query earns: Google organic revenue and sessions of every page, shared by the queries' clicks.

    A page is a site, country and landing page.  Each passes on all it has in proportion to the clicks that its queries
    brought; what pages without such clicks have goes to the site's row without a query.  So a site's rows add up to
    its Google organic totals.  The pages' totals are joined to the queries as amounts per click, one row a page.
    """
    clicks = facts.where(F.col("query").isNotNull()).groupBy(*JOIN_KEY, "query").agg(F.sum("clicks").alias("clicks"))
    clicks = clicks.where(F.col("clicks") > 0)
    organic = distinct_copies(
        hits.where(_is_google_organic()),
        ["hit_id", "site_id", "countryId", landing_page(F.col("landingPagePlusQueryString")).alias("landing_page"),
         "itemRevenue", "sessions"],
    )
    earned = with_country_iso3(organic, country_codes, "countryId").groupBy(*JOIN_KEY).agg(
        F.sum(H.zero_if_null(F.col("itemRevenue"))).alias("item_revenue"),
        F.sum(H.zero_if_null(F.col("sessions"))).alias("sessions"),
    )
    of_page = clicks.groupBy(*JOIN_KEY).agg(F.sum("clicks").alias("_page_clicks"))
    pages = null_safe_join(earned, of_page, JOIN_KEY, how="left")
    shared = null_safe_join(
        clicks, pages.where(F.col("_page_clicks").isNotNull()), JOIN_KEY, how="left"
    ).withColumn("_share", F.col("clicks") / F.col("_page_clicks"))

    def part(name: str) -> Column:
        return F.coalesce(F.sum(F.col("_share") * F.col(name)), F.lit(0.0)).alias(name)

    queries = shared.groupBy("site_id", "query").agg(F.sum("clicks").alias("clicks"), part("item_revenue"), part("sessions"))
    unshared = pages.where(F.col("_page_clicks").isNull()).groupBy("site_id").agg(
        F.sum("item_revenue").alias("item_revenue"), F.sum("sessions").alias("sessions")
    )
    rest = unshared.select("site_id", F.lit(None).cast("string").alias("query"), F.lit(0.0).alias("clicks"), "item_revenue", "sessions")
    return queries.union(rest)


def run_revenue_by_query(spark: SparkSession, folder: str) -> DataFrame:
    facts = daily_facts(read_table(spark, folder, SEARCH_PAGES))
    return revenue_by_query(facts, read_table(spark, folder, TRAFFIC_HITS), read_table(spark, folder, COUNTRY_CODES))


# ---------------------------------------------------------------- monthly overview

def _index_changes_by_month(inspections: DataFrame) -> DataFrame:
    """By how much each month changes the number of a site's inspected and of its indexed URLs.

    Only the last inspection of a URL in a month counts, against the last one of an earlier month.
    """
    month = F.trunc(F.col("fetched_at").cast("date"), "month")
    found = index_candidates(inspections).withColumn("month", month)
    last = latest_by(found, ["site_id", "url", "month"], ["fetched_at", "request_id"], ["verdict"])
    is_indexed = F.when(F.col("verdict").eqNullSafe("PASS"), 1).otherwise(0)
    before = F.lag(is_indexed).over(Window.partitionBy("site_id", "url").orderBy("month"))
    changes = last.select(
        "site_id", "month", F.when(before.isNull(), 1).otherwise(0).alias("inspected"),
        (is_indexed - F.coalesce(before, F.lit(0))).alias("indexed"),
    )
    return changes.groupBy("site_id", "month").agg(
        F.sum("inspected").alias("_inspected"), F.sum("indexed").alias("_indexed"), F.lit(False).alias("_has_data")
    )


def site_monthly_overview(hits: DataFrame, facts: DataFrame, inspections: DataFrame) -> DataFrame:
    """Traffic, search performance and index state of each site by month.

    A month's index state is that of the latest inspection of every URL up to the month's end.  It is the running sum of
    the changes that each month brings, so no inspection is repeated for later months.  Months without hits or search
    facts have no row.
    """
    day = dates.parse_date_hour_minute_date(F.col("dateHourMinute"))
    counted = distinct_copies(
        hits.where(day.isNotNull()),
        ["hit_id", "site_id", F.trunc(day, "month").alias("month"), _is_google_organic().alias("organic"), "sessions",
         "transactions", "itemRevenue", "clientId"],
    )
    sessions = H.zero_if_null(F.col("sessions"))
    traffic = counted.groupBy("site_id", "month").agg(
        F.sum(sessions).alias("sessions"),
        F.sum(F.when(F.col("organic"), sessions).otherwise(0.0)).alias("organic_sessions"),
        F.sum(H.zero_if_null(F.col("transactions"))).alias("transactions"),
        F.sum(H.zero_if_null(F.col("itemRevenue"))).alias("item_revenue"),
        F.count_distinct("clientId").alias("visitors"),
        F.lit(True).alias("_has_data"),
    )
    search = facts.where(F.col("record_date").isNotNull()).groupBy("site_id", F.trunc("record_date", "month").alias("month")).agg(
        F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"),
        F.sum(F.col("position") * F.col("impressions")).alias("_weight"), F.lit(True).alias("_has_data"),
    )
    parts = traffic.unionByName(search, allowMissingColumns=True)
    parts = parts.unionByName(_index_changes_by_month(inspections), allowMissingColumns=True)
    measures = [c for c in parts.columns if c not in ("site_id", "month", "_has_data")]
    months = parts.groupBy("site_id", "month").agg(F.max("_has_data").alias("_has_data"), *(F.max(c).alias(c) for c in measures))
    so_far = Window.partitionBy("site_id").orderBy("month")
    state = months.withColumns(
        {"inspected_urls": F.sum("_inspected").over(so_far), "indexed_urls": F.sum("_indexed").over(so_far)}
    ).where("_has_data")
    counts = ["visitors", "inspected_urls", "indexed_urls"]
    sums = ["sessions", "organic_sessions", "transactions", "item_revenue", "clicks", "impressions"]
    position = F.when(F.col("impressions") != 0, F.col("_weight") / F.col("impressions"))
    return state.withColumn("position", position).fillna(0, counts).fillna(0.0, sums).select(*OVERVIEW_COLUMNS)


OVERVIEW_COLUMNS = [
    "site_id", "month", "sessions", "organic_sessions", "transactions", "item_revenue", "visitors", "clicks",
    "impressions", "position", "inspected_urls", "indexed_urls",
]


def run_site_monthly_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Write the overview partitioned by month and return it."""
    checkpoint_dir(spark)
    tables = (read_table(spark, folder, name) for name in (TRAFFIC_HITS, SEARCH_PAGES, INSPECTION_PAGES))
    hits, pages, inspections = tables
    overview = site_monthly_overview(hits, daily_facts(pages), inspections)
    return write_partitioned(overview, work_dir(spark, "site_monthly_overview"), ["month"]).select(*OVERVIEW_COLUMNS)
