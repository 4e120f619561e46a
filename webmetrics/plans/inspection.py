"""Jobs over landed URL-inspection calls (``inspection_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from webmetrics.functions import dates, urls
from webmetrics.operators.dedupe import latest_by
from webmetrics.operators.upsert import append_delta, compact_into, fold_deltas, merge_new_files, read_deltas
from webmetrics.plans.traffic import write_partitioned
from webmetrics.sources import inspection as I
from webmetrics.sources import search as S
from webmetrics.sources.tables import INSPECTION_PAGES, SEARCH_PAGES, read_table, table_path
from webmetrics.storage import checkpoint_dir, table_dir, work_dir

INSPECTION_COLUMNS = [
    "request_id", "site_id", "url_full", "url", "url_parameter", "url_nodomain", "record_date", "record_time",
    "response", "index_status_result_verdict", "coverage_state", "robotstxt_state", "indexing_state",
    "last_crawl_time", "page_fetch_state", "google_canonical", "user_canonical", "sitemap", "referring_urls",
    "crawled_as", "mobile_usability_result_verdict",
]


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INSPECTION_PAGES)


def url_inspections(pages: DataFrame) -> DataFrame:
    """One typed row per inspection call with verdicts, fetch date and time, and URL parts."""
    parsed = I.parse_inspections(pages)
    url = F.col("url")
    response = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("_i").isNotNull(), F.lit("success"))
        .otherwise(F.lit("empty"))
    )
    fields = I.index_status_fields()
    return parsed.select(
        "request_id", "site_id",
        url.alias("url_full"),
        urls.url_path(url).alias("url"),
        urls.url_parameter(url).alias("url_parameter"),
        urls.strip_host(url).alias("url_nodomain"),
        F.to_date("fetched_at").alias("record_date"),
        dates.hh_mm_ss(F.col("fetched_at")).alias("record_time"),
        response.alias("response"),
        *[c.alias(n) for n, c in fields.items()],
        F.col("_i.mobileUsabilityResult.verdict").alias("mobile_usability_result_verdict"),
    )


def run_ingest_url_inspections(spark: SparkSession, folder: str) -> DataFrame:
    """Write the inspection table partitioned by site and return it."""
    checkpoint_dir(spark)
    path = work_dir(spark, "url_inspections")
    return write_partitioned(url_inspections(_pages(spark, folder)), path, ["site_id"]).select(*INSPECTION_COLUMNS)


def url_parts(pages: DataFrame) -> DataFrame:
    url = F.col("url")
    return pages.select("url").distinct().select(
        "url", urls.url_path(url).alias("path"), urls.url_parameter(url).alias("parameter"), urls.strip_host(url).alias("nodomain")
    )


def run_url_parts(spark: SparkSession, folder: str) -> DataFrame:
    return url_parts(_pages(spark, folder))


# ---------------------------------------------------------------- current index status

INDEX_CANDIDATE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("coverage_state", T.StringType()),
    T.StructField("indexing_state", T.StringType()),
    T.StructField("page_fetch_state", T.StringType()),
    T.StructField("google_canonical", T.StringType()),
    T.StructField("last_crawl_time", T.TimestampNTZType()),
    T.StructField("mobile_verdict", T.StringType()),
])

INDEX_STATUS_COLUMNS = [
    "url", "site_id", "verdict", "coverage_state", "indexing_state", "page_fetch_state", "google_canonical",
    "last_crawl_time", "mobile_verdict", "inspected_at", "inspections",
]


def index_candidates(pages: DataFrame) -> DataFrame:
    """Successful inspections that carry an index status, one row per call."""
    parsed = I.parse_inspections(pages).where(F.col("_i.indexStatusResult").isNotNull())
    s = "_i.indexStatusResult"
    return parsed.select(
        "url", "request_id", "fetched_at", "site_id",
        F.col(f"{s}.verdict").alias("verdict"),
        F.col(f"{s}.coverageState").alias("coverage_state"),
        F.col(f"{s}.indexingState").alias("indexing_state"),
        F.col(f"{s}.pageFetchState").alias("page_fetch_state"),
        F.col(f"{s}.googleCanonical").alias("google_canonical"),
        dates.utc_instant_as_ntz(F.col(f"{s}.lastCrawlTime")).alias("last_crawl_time"),
        F.col("_i.mobileUsabilityResult.verdict").alias("mobile_verdict"),
    ).distinct()


def merge_url_index_status(pages: DataFrame, table_path: str, batch_id: str | int | None = None) -> None:
    """Merge a batch of landed inspection calls into the index-status table at ``table_path``."""
    append_delta(index_candidates(pages), table_path, batch_id)
    fold_deltas(pages.sparkSession, table_path, INDEX_CANDIDATE_SCHEMA, DataFrame.distinct)


def read_url_index_status(spark: SparkSession, table_path: str) -> DataFrame:
    """The current index-status table: per URL the newest inspection (ties: greatest request id)."""
    cands = read_deltas(spark, table_path, INDEX_CANDIDATE_SCHEMA)
    values = [c for c in INDEX_CANDIDATE_SCHEMA.fieldNames() if c not in ("url",)]
    winners = latest_by(cands, ["url"], ["fetched_at", "request_id"], values)
    counts = cands.groupBy("url").agg(F.count_distinct("request_id").alias("inspections"))
    return winners.join(counts, "url").select(
        *[c for c in INDEX_STATUS_COLUMNS if c not in ("inspected_at", "inspections")],
        F.col("fetched_at").alias("inspected_at"), "inspections",
    )


def compact_url_index_status(spark: SparkSession, table_path: str, new_table_path: str) -> None:
    """Copy the index-status table's candidates, one per (url, request), into a fresh keyed table.

    The per-URL inspection count needs every distinct inspection, so the
    compacted table keeps one candidate row per inspection rather than one
    row per URL.
    """
    cands = read_deltas(spark, table_path, INDEX_CANDIDATE_SCHEMA)
    compact_into(cands.distinct(), new_table_path)


def run_upsert_url_index_status(spark: SparkSession, folder: str) -> DataFrame:
    """The index-status table, kept from run to run, after merging the landed files that are new since the last run."""
    source = table_path(folder, INSPECTION_PAGES)
    path = table_dir(spark, "url_index_status", source)
    merge_new_files(spark, source, path, lambda pages: merge_url_index_status(pages, path))
    return read_url_index_status(spark, path)


# ---------------------------------------------------------------- reports

def latest_inspection_per_url(pages: DataFrame) -> DataFrame:
    """Per (site, url) the newest call (ties: greatest request id), errors included."""
    parsed = I.parse_inspections(pages).select(
        "site_id", "url", "fetched_at", "request_id",
        F.col("_i.indexStatusResult.verdict").alias("verdict"),
        F.col("_i.indexStatusResult.coverageState").alias("coverage_state"),
        dates.utc_instant_as_ntz(F.col("_i.indexStatusResult.lastCrawlTime")).alias("last_crawl_time"),
    )
    return latest_by(parsed, ["site_id", "url"], ["fetched_at", "request_id"], ["verdict", "coverage_state", "last_crawl_time"])


def index_coverage_by_site(pages: DataFrame) -> DataFrame:
    latest = latest_inspection_per_url(pages)
    return latest.groupBy("site_id", "verdict", "coverage_state").agg(F.count(F.lit(1)).alias("urls"))


def run_index_coverage_by_site(spark: SparkSession, folder: str) -> DataFrame:
    return index_coverage_by_site(_pages(spark, folder))


def indexed_pages_without_clicks(inspections: DataFrame, search_pages: DataFrame) -> DataFrame:
    """URLs whose newest inspection passed but which earned no search click, with their impressions."""
    passed = latest_inspection_per_url(inspections).where(F.col("verdict") == "PASS")
    per_page = S.search_rows(search_pages).groupBy("site_id", F.col("landing_page_full").alias("url")).agg(
        F.count_if(F.col("clicks") > 0).alias("_clicked"),
        F.sum("impressions").alias("_imp"),
    )
    joined = passed.join(per_page, ["site_id", "url"], "left")
    return joined.where(F.coalesce(F.col("_clicked"), F.lit(0)) == 0).select(
        "site_id", "url", "last_crawl_time", F.coalesce(F.col("_imp"), F.lit(0.0)).alias("impressions")
    )


def run_indexed_pages_without_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return indexed_pages_without_clicks(_pages(spark, folder), read_table(spark, folder, SEARCH_PAGES))


# ---------------------------------------------------------------- history

def index_status_changes(pages: DataFrame) -> DataFrame:
    """Every inspection whose verdict differs from the one before it of the same URL, with what was true before.

    Failed inspections are skipped.  A missing verdict is a verdict of its own.  ``previous_since`` is when the
    previous verdict was first seen in its unbroken run.  The window holds the inspections of one URL, whose number
    the inspection service limits per day.
    """
    by_time = Window.partitionBy("site_id", "url").orderBy("fetched_at", "request_id")
    previous = index_candidates(pages).select(
        "site_id", "url", "request_id", "fetched_at", "verdict", "coverage_state",
        F.lag("request_id").over(by_time).isNull().alias("_is_first"),
        F.lag("verdict").over(by_time).alias("previous_verdict"),
        F.lag("coverage_state").over(by_time).alias("previous_coverage_state"),
    )
    changed = ~F.col("_is_first") & ~F.col("verdict").eqNullSafe(F.col("previous_verdict"))
    run_start = F.last(F.when(F.col("_is_first") | F.col("_changed"), F.col("fetched_at")), ignorenulls=True)
    runs = previous.withColumn("_changed", changed).withColumn("_since", run_start.over(by_time))
    runs = runs.withColumn("previous_since", F.lag("_since").over(by_time))
    passed = F.lit("PASS")
    return runs.where("_changed").select(
        "site_id", "url", "request_id", F.col("fetched_at").alias("changed_at"), "previous_verdict", "verdict",
        "previous_coverage_state", "coverage_state", "previous_since",
        (F.col("previous_verdict").eqNullSafe(passed) & ~F.col("verdict").eqNullSafe(passed)).alias("dropped"),
    )


def run_index_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    return index_status_changes(_pages(spark, folder))
