"""Jobs over landed search-performance pages (``search_pages``).

Most reports start from :func:`webmetrics.sources.search.search_rows`: the
normalised rows of each report's latest successful fetch.  Measures that are
ratios (click-through rate, position) are recomputed from summed parts, never
summed themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from webmetrics.functions import intent
from webmetrics.functions.sketches import approx_distinct
from webmetrics.operators.bands import POSITION_BAND_EDGES, band_index, band_table
from webmetrics.operators.dedupe import latest_by
from webmetrics.operators.upsert import append_delta, compact_into, fold_deltas, merge_new_files, read_deltas
from webmetrics.plans.traffic import write_partitioned
from webmetrics.sources import search as S
from webmetrics.sources.tables import SEARCH_PAGES, read_table, table_path
from webmetrics.storage import checkpoint_dir, table_dir, work_dir

BRAND_PATTERN = "alderbrook|alder brook"


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SEARCH_PAGES)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


# ---------------------------------------------------------------- ingest

def ingest_search_reports(pages: DataFrame) -> DataFrame:
    return S.search_rows(pages).select(*S.SEARCH_ROW_COLUMNS)


def run_ingest_search_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the normalised search table partitioned by site and date, and return it."""
    checkpoint_dir(spark)
    path = work_dir(spark, "search_reports")
    written = write_partitioned(ingest_search_reports(_pages(spark, folder)), path, ["site_id", "record_date"])
    return written.select(*S.SEARCH_ROW_COLUMNS)


# ---------------------------------------------------------------- reports

def search_report(rows: DataFrame) -> DataFrame:
    """Clicks, impressions, ctr and impression-weighted position by site, query, country and device."""
    src = rows.where(F.col("_has_query"))
    agg = src.groupBy("site_id", "query", "country_iso_code", "device").agg(
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        F.sum(F.col("position") * F.col("impressions")).alias("_pw"),
    )
    return agg.select(
        "site_id", "query", "country_iso_code", "device", "clicks", "impressions",
        _ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
        _ratio(F.col("_pw"), F.col("impressions")).alias("position"),
    )


def run_scan_search(spark: SparkSession, folder: str) -> DataFrame:
    return S.scan_search_rows(_pages(spark, folder)).select(*S.RAW_SCAN_COLUMNS)


def run_search_report(spark: SparkSession, folder: str) -> DataFrame:
    return search_report(S.search_rows(_pages(spark, folder)))


def position_bands(rows: DataFrame, sites: DataFrame, edges: Sequence[float] = POSITION_BAND_EDGES) -> DataFrame:
    """Rows, clicks and impressions per site and right-closed position band; empty bands as zeros.

    ``sites`` lists the sites that get all bands.  The band grid is made by
    exploding the band indexes per site, so no join multiplies rows.
    """
    spark = rows.sparkSession
    n_bands = len(edges) - 1
    banded = rows.select("site_id", band_index(F.col("position"), edges).alias("_band"), "clicks", "impressions")
    agg = banded.where(F.col("_band").isNotNull()).groupBy("site_id", "_band").agg(
        F.count(F.lit(1)).alias("queries"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
    )
    grid = sites.select("site_id").distinct().select(
        "site_id", F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1))).alias("_band")
    )
    bands = F.broadcast(band_table(spark, edges))
    return (
        grid.join(agg, ["site_id", "_band"], "left")
        .join(bands, "_band")
        .select(
            "site_id", "position", "lo", "hi",
            F.coalesce("queries", F.lit(0)).cast("bigint").alias("queries"),
            F.coalesce("clicks", F.lit(0.0)).alias("clicks"),
            F.coalesce("impressions", F.lit(0.0)).alias("impressions"),
        )
    )


def run_position_bins(spark: SparkSession, folder: str) -> DataFrame:
    rows = S.search_rows(_pages(spark, folder))
    return position_bands(rows, rows)


def run_question_position_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Position bands of question searches; every site with search rows gets all bands."""
    rows = S.search_rows(_pages(spark, folder))
    return position_bands(rows.where(F.col("is_question")), rows)


REPORT_SLICE_OFFSET = 100
REPORT_SLICE_SIZE = 100


def report_slice(report: DataFrame, offset: int = REPORT_SLICE_OFFSET, size: int = REPORT_SLICE_SIZE) -> DataFrame:
    """Rows ``offset`` to ``offset + size - 1`` of the search report by clicks (a total order).

    Sort and limit run as one top-(offset + size) step; only those rows are
    numbered.
    """
    order = [
        F.col("clicks").desc(), F.col("site_id").asc_nulls_first(), F.col("query").asc_nulls_first(),
        F.col("country_iso_code").asc_nulls_first(), F.col("device").asc_nulls_first(),
    ]
    top = report.orderBy(*order).limit(offset + size)
    numbered = top.withColumn("slice_pos", (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint"))
    return numbered.where(F.col("slice_pos") >= offset).select(
        "slice_pos", "site_id", "query", "country_iso_code", "device", "clicks", "impressions", "ctr", "position"
    )


def run_report_slice(spark: SparkSession, folder: str) -> DataFrame:
    return report_slice(run_search_report(spark, folder))


# ---------------------------------------------------------------- labels over every landed row

def all_landed_rows(pages: DataFrame) -> DataFrame:
    """Rows of every landed page with a null error and a rows array (repeats kept)."""
    return S.explode_rows(S.parse_search_pages(pages))


def intent_flags(pages: DataFrame) -> DataFrame:
    """Distinct raw queries with their question, transactional and investigation flags."""
    rows = all_landed_rows(pages).where(F.array_contains("dimensions", "query"))
    q = F.col("query")
    return (
        rows.select(F.col("raw_query").alias("query")).where(q.isNotNull()).distinct()
        .select("query", intent.is_question(q).alias("is_question"),
                intent.is_transactional(q).alias("is_transactional"),
                intent.is_investigation(q).alias("is_investigation"))
    )


def run_intent_flags(spark: SparkSession, folder: str) -> DataFrame:
    return intent_flags(_pages(spark, folder))


def branded_rows(pages: DataFrame, pattern: str = BRAND_PATTERN) -> DataFrame:
    """Every landed row of reports with a query, flagged when the lower-cased query starts with ``pattern``."""
    rows = all_landed_rows(pages).where(F.array_contains("dimensions", "query"))
    q = F.lower(F.col("raw_query"))
    return rows.select(
        "request_id", "page_no", "fetched_at", "row_no", q.alias("query"),
        intent.starts_with_pattern(q, pattern).alias("is_branded"),
    )


def run_flag_branded(spark: SparkSession, folder: str) -> DataFrame:
    return branded_rows(_pages(spark, folder))


def site_brand_token(site_id: Column) -> Column:
    """Brand token of a site: host after ``sc-domain:`` up to its first ``-`` or ``.``, lower-cased."""
    host = F.regexp_replace(site_id, r"^sc-domain:", "")
    return F.lower(F.regexp_extract(host, r"^([^.\-]*)", 1))


def brand_share_by_site_month(rows: DataFrame) -> DataFrame:
    """Branded versus all clicks and impressions per site and month, brand from the site's host."""
    src = rows.where(F.col("record_date").isNotNull())
    token = site_brand_token(F.col("site_id"))
    branded = F.coalesce(F.col("query").startswith(token), F.lit(False))
    per = src.select(
        "site_id", F.trunc("record_date", "month").alias("month"), "clicks", "impressions", branded.alias("_b")
    )
    agg = per.groupBy("site_id", "month").agg(
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        F.coalesce(F.sum(F.when(F.col("_b"), F.col("clicks"))), F.lit(0.0)).alias("branded_clicks"),
        F.coalesce(F.sum(F.when(F.col("_b"), F.col("impressions"))), F.lit(0.0)).alias("branded_impressions"),
    )
    return agg.withColumn("branded_click_share", _ratio(F.col("branded_clicks"), F.col("clicks")))


def run_brand_share_by_site_month(spark: SparkSession, folder: str) -> DataFrame:
    return brand_share_by_site_month(S.search_rows(_pages(spark, folder)))


def approx_distinct_queries(rows: DataFrame) -> DataFrame:
    src = rows.where(F.col("record_date").isNotNull() & F.col("query").isNotNull())
    return src.groupBy("site_id", F.trunc("record_date", "month").alias("month")).agg(
        approx_distinct("query").alias("queries_approx"),
        F.sum("impressions").alias("impressions"),
    )


def run_approx_distinct_queries(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_queries(S.search_rows(_pages(spark, folder)))


# ---------------------------------------------------------------- revisions

def refetch_changes(pages: DataFrame) -> DataFrame:
    """Reports fetched more than once: first and latest fetch totals side by side."""
    parsed = S.one_copy_per_page(S.parse_search_pages(pages))
    per_fetch = parsed.select(
        "site_id", "report_id", "request_id", "fetched_at",
        F.size("rows").alias("_n"),
        F.aggregate("rows", F.lit(0.0), lambda a, r: a + F.coalesce(r["clicks"].try_cast("double"), F.lit(0.0))).alias("_c"),
        F.aggregate("rows", F.lit(0.0), lambda a, r: a + F.coalesce(r["impressions"].try_cast("double"), F.lit(0.0))).alias("_i"),
    ).groupBy("report_id", "request_id").agg(
        F.min("site_id").alias("site_id"),
        F.max("fetched_at").alias("_t"),
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum("_c").alias("clicks"),
        F.sum("_i").alias("impressions"),
    )
    fetch = F.struct("_t", "request_id", "rows", "clicks", "impressions")
    per_report = per_fetch.groupBy("report_id").agg(
        F.min("site_id").alias("site_id"),
        F.count(F.lit(1)).alias("fetches"),
        F.min(fetch).alias("_first"),
        F.max(fetch).alias("_latest"),
    ).where(F.col("fetches") >= 2)
    return per_report.select(
        "site_id", "report_id", "fetches",
        F.col("_first.request_id").alias("first_request_id"),
        F.col("_latest.request_id").alias("latest_request_id"),
        F.col("_first.rows").alias("rows_first"),
        F.col("_latest.rows").alias("rows_latest"),
        F.col("_first.clicks").alias("clicks_first"),
        F.col("_latest.clicks").alias("clicks_latest"),
        F.col("_first.impressions").alias("impressions_first"),
        F.col("_latest.impressions").alias("impressions_latest"),
    )


def run_search_refetch_changes(spark: SparkSession, folder: str) -> DataFrame:
    return refetch_changes(_pages(spark, folder))


# ---------------------------------------------------------------- daily fact table

DAILY_DIMENSIONS = ["date", "country", "device", "page", "query"]
DAILY_KEY = ["site_id", "record_date", "country_iso_code", "device", "page", "query"]
DAILY_COLUMNS = [*DAILY_KEY, "clicks", "impressions", "ctr", "position", "last_fetched_at"]
DAILY_CANDIDATE_SCHEMA = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("record_date", T.DateType()),
    T.StructField("country_iso_code", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("clicks", T.DoubleType()),
    T.StructField("impressions", T.DoubleType()),
    T.StructField("position", T.DoubleType()),
])
_DAILY_ORDER = ["fetched_at", "request_id", "page_no", "clicks"]
_DAILY_VALUES = ["fetched_at", "request_id", "page_no", "clicks", "impressions", "position"]


def daily_candidates(pages: DataFrame) -> DataFrame:
    """Candidate daily rows from pages with exactly the daily dimensions, one winner per key per batch.

    Country is upper-cased and device lower-cased; page and query stay as
    received.  The winner is the latest fetch (ties: greatest request id,
    then page number, then greater clicks).
    """
    daily = pages.where(F.col("dimensions") == F.array(*[F.lit(d) for d in DAILY_DIMENSIONS]))
    rows = S.explode_rows(S.parse_search_pages(daily)).select(
        "site_id",
        S.parse_iso_date_column("raw_date").alias("record_date"),
        F.upper("raw_country").alias("country_iso_code"),
        F.lower("raw_device").alias("device"),
        F.col("raw_page").alias("page"),
        F.col("raw_query").alias("query"),
        "fetched_at", "request_id", "page_no", "clicks", "impressions", "position",
    )
    return latest_by(rows, DAILY_KEY, _DAILY_ORDER, _DAILY_VALUES)


def _daily_winners(candidates: DataFrame) -> DataFrame:
    return latest_by(candidates, DAILY_KEY, _DAILY_ORDER, _DAILY_VALUES)


def merge_search_daily(pages: DataFrame, table_path: str, batch_id: str | int | None = None) -> None:
    """Merge a batch of landed search pages into the daily fact table at ``table_path``."""
    append_delta(daily_candidates(pages), table_path, batch_id)
    fold_deltas(pages.sparkSession, table_path, DAILY_CANDIDATE_SCHEMA, _daily_winners)


def read_search_daily(spark: SparkSession, table_path: str) -> DataFrame:
    """The daily search fact table: per key the candidate of the latest fetch."""
    cands = read_deltas(spark, table_path, DAILY_CANDIDATE_SCHEMA)
    return _daily_winners(cands).select(
        *DAILY_KEY, "clicks", "impressions", _ratio(F.col("clicks"), F.col("impressions")).alias("ctr"), "position",
        F.col("fetched_at").alias("last_fetched_at"),
    )


def compact_search_daily(spark: SparkSession, table_path: str, new_table_path: str) -> None:
    """Copy the daily table's current winners into a fresh keyed table at ``new_table_path``."""
    cands = read_deltas(spark, table_path, DAILY_CANDIDATE_SCHEMA)
    compact_into(_daily_winners(cands), new_table_path)


def run_upsert_search_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table, kept from run to run, after merging the landed files that are new since the last run."""
    source = table_path(folder, SEARCH_PAGES)
    path = table_dir(spark, "search_daily", source)
    merge_new_files(spark, source, path, lambda pages: merge_search_daily(pages, path))
    return read_search_daily(spark, path)
