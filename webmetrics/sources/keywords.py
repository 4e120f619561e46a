"""Landed keyword-service responses (``keyword_pages``) and keyword requests.

Endpoints and their payload lists:

- ``historical``: ``results[]`` of ``text``, optional ``close_variants[]`` and
  ``keyword_metrics``;
- ``plan_historical``: ``metrics[]`` of ``search_query`` and ``keyword_metrics``;
- ``ideas``: ``results[]`` of ``text`` and ``keyword_idea_metrics``;
- ``forecast``: ``keyword_forecasts[]`` of a plan keyword resource name and
  its ``keyword_forecast``.

Numbers may be quoted, so every number is read as text and cast.  A monthly
series is ``monthly_search_volumes[]`` of ``monthly_searches``, ``year`` and a
month enum (2 = January .. 13 = December).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HISTORICAL = "historical"
PLAN_HISTORICAL = "plan_historical"
IDEAS = "ideas"
FORECAST = "forecast"

_S = T.StringType()
METRICS_STRUCT = T.StructType([
    T.StructField("avg_monthly_searches", _S),
    T.StructField("competition", _S),
    T.StructField("competition_index", _S),
    T.StructField("low_top_of_page_bid_micros", _S),
    T.StructField("high_top_of_page_bid_micros", _S),
    T.StructField("monthly_search_volumes", T.ArrayType(T.StructType([
        T.StructField("monthly_searches", _S),
        T.StructField("year", _S),
        T.StructField("month", _S),
    ]))),
])

KEYWORD_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("text", _S),
        T.StructField("close_variants", T.ArrayType(_S)),
        T.StructField("keyword_metrics", METRICS_STRUCT),
        T.StructField("keyword_idea_metrics", METRICS_STRUCT),
    ]))),
    T.StructField("metrics", T.ArrayType(T.StructType([
        T.StructField("search_query", _S),
        T.StructField("keyword_metrics", METRICS_STRUCT),
    ]))),
    T.StructField("keyword_forecasts", T.ArrayType(T.StructType([
        T.StructField("keyword_plan_ad_group_keyword", _S),
        T.StructField("keyword_forecast", T.StructType([
            T.StructField("impressions", _S),
            T.StructField("clicks", _S),
            T.StructField("ctr", _S),
            T.StructField("average_cpc", _S),
            T.StructField("cost_micros", _S),
        ])),
    ]))),
])

PAGE_COLUMNS = ["request_id", "site_id", "page_no", "fetched_at", "location_codes", "endpoint"]


def parse_keyword_pages(pages: DataFrame, endpoints: list[str]) -> DataFrame:
    """Pages of the given endpoints with a null error, parsed as ``_j``, with ``date_obtained`` and market code."""
    return pages.where(F.col("endpoint").isin(endpoints) & F.col("error").isNull()).select(
        *PAGE_COLUMNS,
        F.to_date("fetched_at").alias("date_obtained"),
        F.array_join("location_codes", "-").alias("country_iso_code"),
        F.from_json("payload", KEYWORD_PAYLOAD_SCHEMA).alias("_j"),
    )


def measures(m: Column) -> list[Column]:
    """Keyword measures of a metrics struct, typed, plus the series and its month enums."""
    vols = F.coalesce(m["monthly_search_volumes"], F.array().cast(METRICS_STRUCT["monthly_search_volumes"].dataType))
    return [
        m["avg_monthly_searches"].try_cast("bigint").alias("avg_searches"),
        m["competition"].alias("competition"),
        m["competition_index"].try_cast("bigint").alias("competition_index"),
        m["low_top_of_page_bid_micros"].try_cast("bigint").alias("low_top_of_page_bid_micros"),
        m["high_top_of_page_bid_micros"].try_cast("bigint").alias("high_top_of_page_bid_micros"),
        F.transform(vols, lambda v: v["monthly_searches"].try_cast("bigint")).alias("volume_trend"),
        F.transform(vols, lambda v: v["year"].try_cast("int")).alias("_years"),
        F.transform(vols, lambda v: v["month"].try_cast("int")).alias("months"),
    ]


def history_results(parsed: DataFrame) -> DataFrame:
    """One row per returned keyword of ``historical`` and ``plan_historical`` pages.

    Columns: the page columns, ``position`` in the page, ``query`` (the text
    field as received), ``close_variants`` (historical only) and the measures.
    """
    hist = parsed.where(F.col("endpoint") == HISTORICAL).select(
        *PAGE_COLUMNS, "date_obtained", "country_iso_code",
        F.posexplode("_j.results").alias("position", "_e"),
    ).select(
        *PAGE_COLUMNS, "date_obtained", "country_iso_code", F.col("position").cast("int").alias("position"),
        F.col("_e.text").alias("query"), F.col("_e.close_variants").alias("close_variants"),
        *measures(F.col("_e.keyword_metrics")),
    )
    plan = parsed.where(F.col("endpoint") == PLAN_HISTORICAL).select(
        *PAGE_COLUMNS, "date_obtained", "country_iso_code",
        F.posexplode("_j.metrics").alias("position", "_e"),
    ).select(
        *PAGE_COLUMNS, "date_obtained", "country_iso_code", F.col("position").cast("int").alias("position"),
        F.col("_e.search_query").alias("query"), F.lit(None).cast("array<string>").alias("close_variants"),
        *measures(F.col("_e.keyword_metrics")),
    )
    return hist.unionByName(plan)


def idea_results(parsed: DataFrame) -> DataFrame:
    """One row per idea of ``ideas`` pages, with its page position."""
    return parsed.where(F.col("endpoint") == IDEAS).select(
        *PAGE_COLUMNS, "date_obtained", F.posexplode("_j.results").alias("position", "_e"),
    ).select(
        *PAGE_COLUMNS, "date_obtained", F.col("position").cast("int").alias("position"),
        F.col("_e.text").alias("phrase"), *measures(F.col("_e.keyword_idea_metrics")),
    )


def forecast_rows(parsed: DataFrame) -> DataFrame:
    """One row per forecast element of ``forecast`` pages."""
    e = F.col("_e.keyword_forecast")
    return parsed.where(F.col("endpoint") == FORECAST).select(
        *PAGE_COLUMNS, "date_obtained", F.posexplode("_j.keyword_forecasts").alias("position", "_e"),
    ).select(
        F.col("request_id").alias("plan_resource_name"), "date_obtained", "position",
        F.col("_e.keyword_plan_ad_group_keyword").alias("keyword_resource_name"),
        e["impressions"].try_cast("double").alias("impressions"),
        e["clicks"].try_cast("double").alias("clicks"),
        e["ctr"].try_cast("double").alias("ctr"),
        e["average_cpc"].try_cast("bigint").alias("average_cpc"),
        e["cost_micros"].try_cast("bigint").alias("cost_micros"),
    )


def series_points(trend: Column, years: Column, months: Column) -> Column:
    """The series as an array of ``(point, volume, year, month)`` structs in series order."""
    return F.transform(
        trend,
        lambda v, i: F.struct(
            i.alias("point"), v.alias("volume"), F.get(years, i).alias("year"), F.get(months, i).alias("month")
        ),
    )
