"""Landed URL-inspection calls (``inspection_pages``): one row per call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webmetrics.functions import dates

INSPECTION_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("inspectionResult", T.StructType([
        T.StructField("indexStatusResult", T.StructType([
            T.StructField("verdict", T.StringType()),
            T.StructField("coverageState", T.StringType()),
            T.StructField("robotsTxtState", T.StringType()),
            T.StructField("indexingState", T.StringType()),
            T.StructField("lastCrawlTime", T.StringType()),
            T.StructField("pageFetchState", T.StringType()),
            T.StructField("googleCanonical", T.StringType()),
            T.StructField("userCanonical", T.StringType()),
            T.StructField("sitemap", T.ArrayType(T.StringType())),
            T.StructField("referringUrls", T.ArrayType(T.StringType())),
            T.StructField("crawledAs", T.StringType()),
        ])),
        T.StructField("mobileUsabilityResult", T.StructType([
            T.StructField("verdict", T.StringType()),
        ])),
    ])),
])


def parse_inspections(pages: DataFrame) -> DataFrame:
    """Every inspection call with its parsed payload as ``_i`` (null for errors and bad payloads)."""
    return pages.select(
        "site_id", "request_id", "url", "fetched_at", "error",
        F.when(F.col("error").isNull(), F.from_json("payload", INSPECTION_PAYLOAD_SCHEMA)["inspectionResult"]).alias("_i"),
    )


def index_status_fields(prefix: str = "_i.indexStatusResult") -> dict[str, F.Column]:
    """Typed index-status fields of a parsed call, keyed by output name."""
    s = prefix
    return {
        "index_status_result_verdict": F.col(f"{s}.verdict"),
        "coverage_state": F.col(f"{s}.coverageState"),
        "robotstxt_state": F.col(f"{s}.robotsTxtState"),
        "indexing_state": F.col(f"{s}.indexingState"),
        "last_crawl_time": dates.utc_instant_as_ntz(F.col(f"{s}.lastCrawlTime")),
        "page_fetch_state": F.col(f"{s}.pageFetchState"),
        "google_canonical": F.col(f"{s}.googleCanonical"),
        "user_canonical": F.col(f"{s}.userCanonical"),
        "sitemap": F.col(f"{s}.sitemap"),
        "referring_urls": F.col(f"{s}.referringUrls"),
        "crawled_as": F.col(f"{s}.crawledAs"),
    }
