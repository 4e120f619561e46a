"""Landed tables, read by name from a folder of Parquet files.

Each landed table is one Parquet dataset ``<folder>/<name>.parquet``.  Reading
through :func:`read_table` keeps the scan lazy, so the columns and filters a
job uses are pruned and pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRAFFIC_HITS = "traffic_hits"
ANALYTICS_PAGES = "analytics_pages"
SEARCH_PAGES = "search_pages"
INSPECTION_PAGES = "inspection_pages"
KEYWORD_REQUESTS = "keyword_requests"
KEYWORD_SEEDS = "keyword_seeds"
KEYWORD_PAGES = "keyword_pages"
AD_ROWS = "ad_rows"
COUNTRY_CODES = "country_codes"
GEO_TARGETS = "geo_targets"
CSV_EXPORTS = "csv_exports"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan one landed table."""
    return spark.read.parquet(table_path(folder, name))
