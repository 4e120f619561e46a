"""Landed search-performance pages.

A page's payload holds ``rows`` of ``keys`` (one value per requested
dimension, in the order of the page's ``dimensions`` column) and four
metrics.  Numbers may arrive quoted, so they are read as strings and cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webmetrics.functions import intent, urls
from webmetrics.operators.dedupe import earliest_by

SEARCH_METRICS = ["clicks", "impressions", "ctr", "position"]
SEARCH_DIMENSIONS = ["date", "country", "device", "page", "query"]

SEARCH_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("keys", T.ArrayType(T.StringType())),
        *[T.StructField(m, T.StringType()) for m in SEARCH_METRICS],
    ]))),
    T.StructField("responseAggregationType", T.StringType()),
])

PAGE_COLUMNS = ["site_id", "report_id", "request_id", "page_no", "fetched_at", "dimensions"]


def parse_search_pages(pages: DataFrame) -> DataFrame:
    """Pages with a null error whose payload has a ``rows`` array, with the parsed ``rows``.

    Every landed copy of a page is kept.
    """
    parsed = pages.where(F.col("error").isNull()).select(
        *PAGE_COLUMNS, F.from_json("payload", SEARCH_PAYLOAD_SCHEMA).alias("_j")
    )
    return parsed.where(F.col("_j.rows").isNotNull()).select(*PAGE_COLUMNS, F.col("_j.rows").alias("rows"))


def one_copy_per_page(parsed: DataFrame, *of_all_copies: Column) -> DataFrame:
    """Keep the earliest-landed copy of each ``(request_id, page_no)``, with aggregates ``of_all_copies`` if given.

    Ties on ``fetched_at`` go to the smallest ``site_id``, then ``report_id``
    (nulls last).  Copies are reduced by aggregation, so a page landed many
    times never gathers its copies in one task.
    """
    return earliest_by(
        parsed,
        ["request_id", "page_no"],
        [F.col("fetched_at"), F.col("site_id").isNull(), F.col("site_id"), F.col("report_id").isNull(), F.col("report_id")],
        *of_all_copies,
    )


def latest_fetch_pages(parsed: DataFrame) -> DataFrame:
    """Pages of each report's latest successful fetch, one copy per page.

    The latest fetch is the request with the greatest ``fetched_at`` of all its landed pages (ties: greatest
    ``request_id``).  It is chosen from the pages that were already reduced to one copy each, so payloads are read and
    parsed once: Spark reuses the shuffled pages for both sides of the join.
    """
    pages = one_copy_per_page(parsed, F.max("fetched_at").alias("_t"))
    # True for all pages that the join can keep. Stated here, it holds for both sides, which Spark can then share.
    pages = pages.where(F.col("_t").isNotNull() & F.col("request_id").isNotNull())
    per_request = pages.groupBy("report_id", "request_id").agg(F.max("_t").alias("_t"))
    winners = per_request.groupBy("report_id").agg(F.max(F.struct("_t", "request_id")).alias("_w")).select(
        "report_id", F.col("_w.request_id").alias("request_id")
    )
    return pages.join(winners, ["report_id", "request_id"], "left_semi").select(parsed.columns)


def dimension_value(dims: Column, keys: Column, name: str) -> Column:
    """The key under dimension ``name``; null when the report lacks that dimension."""
    return F.get(keys, F.array_position(dims, F.lit(name)) - 1)


def explode_rows(pages: DataFrame) -> DataFrame:
    """One row per payload row with ``row_no`` and the raw dimension values and metrics."""
    exploded = pages.select(*PAGE_COLUMNS, F.posexplode("rows").alias("row_no", "_r"))
    dims = F.col("dimensions")
    keys = F.col("_r.keys")
    return exploded.select(
        *PAGE_COLUMNS,
        F.col("row_no").cast("int").alias("row_no"),
        *[dimension_value(dims, keys, d).alias(f"raw_{d}") for d in SEARCH_DIMENSIONS],
        *[F.col(f"_r.{m}").try_cast("double").alias(m) for m in SEARCH_METRICS],
    )


SEARCH_ROW_COLUMNS = [
    "site_id", "report_id", "request_id", "page_no", "row_no", "record_date", "country_iso_code", "device",
    "landing_page_full", "query", "clicks", "impressions", "ctr", "position", "landing_page_parameter",
    "landing_page", "landing_page_nodomain", "is_question", "is_transactional", "is_investigation",
]


def parse_iso_date_column(name: str) -> Column:
    """A ``yyyy-MM-dd`` text column as a date (null when malformed)."""
    return F.try_to_date(F.col(name), "yyyy-MM-dd")


def normalize_search_rows(rows: DataFrame) -> DataFrame:
    """Normalised search rows: typed date, upper-case country, lower-case device and query, URL parts, intent."""
    page = F.col("raw_page")
    query = F.lower(F.col("raw_query"))
    return rows.select(
        "site_id", "report_id", "request_id", "page_no", "row_no",
        parse_iso_date_column("raw_date").alias("record_date"),
        F.upper(F.col("raw_country")).alias("country_iso_code"),
        F.lower(F.col("raw_device")).alias("device"),
        page.alias("landing_page_full"),
        query.alias("query"),
        *SEARCH_METRICS,
        urls.url_parameter(page).alias("landing_page_parameter"),
        urls.url_path(page).alias("landing_page"),
        urls.strip_host(page).alias("landing_page_nodomain"),
        intent.is_question(query).alias("is_question"),
        intent.is_transactional(query).alias("is_transactional"),
        intent.is_investigation(query).alias("is_investigation"),
        F.array_contains(F.col("dimensions"), "query").alias("_has_query"),
    )


def search_rows(pages: DataFrame) -> DataFrame:
    """Normalised rows of each report's latest successful fetch.

    Carries a private ``_has_query`` column telling whether the report asked
    for the query dimension; :data:`SEARCH_ROW_COLUMNS` is the public schema.
    """
    return normalize_search_rows(explode_rows(latest_fetch_pages(parse_search_pages(pages))))


RAW_SCAN_COLUMNS = [
    "site_id", "report_id", "request_id", "page_no", "fetched_at", "row_no", "search_type", "response_aggregation_type",
    *SEARCH_DIMENSIONS, *SEARCH_METRICS,
]


def scan_search_rows(pages: DataFrame) -> DataFrame:
    """Every landed search row (repeats kept) with each key spread over its named dimension, not normalised."""
    parsed = pages.where(F.col("error").isNull()).select(
        *PAGE_COLUMNS, "search_type", F.from_json("payload", SEARCH_PAYLOAD_SCHEMA).alias("_j")
    ).where(F.col("_j.rows").isNotNull())
    exploded = parsed.select(
        *PAGE_COLUMNS, "search_type", F.col("_j.responseAggregationType").alias("response_aggregation_type"),
        F.posexplode("_j.rows").alias("row_no", "_r"),
    )
    dims, keys = F.col("dimensions"), F.col("_r.keys")
    return exploded.select(
        "site_id", "report_id", "request_id", "page_no", "fetched_at", F.col("row_no").cast("int").alias("row_no"),
        "search_type", "response_aggregation_type",
        *[dimension_value(dims, keys, d).alias(d) for d in SEARCH_DIMENSIONS],
        *[F.col(f"_r.{m}").try_cast("double").alias(m) for m in SEARCH_METRICS],
    )
