"""Reports over the daily search fact table: one row per site, date, country, device, page and query.

Queries are compared in lower case with their white space kept, and pages by their path, so that forms of a page that
differ only in host or parameters count as one.  Positions are weighted by impressions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webmetrics.functions import intent, labels, urls
from webmetrics.operators.bands import POSITION_BAND_EDGES, band_index
from webmetrics.plans.search import daily_candidates
from webmetrics.sources.tables import SEARCH_PAGES, read_table

REPORT_START, REPORT_END = dt.date(2023, 1, 1), dt.date(2024, 12, 31)


def daily_facts(pages: DataFrame) -> DataFrame:
    """The daily facts of landed pages, each from its latest fetch, with ``query`` in lower case and the page's path."""
    return daily_candidates(pages).select(
        "site_id", "record_date", "country_iso_code", "device", "page", urls.url_path(F.col("page")).alias("landing_page"),
        F.lower("query").alias("query"), "clicks", "impressions", "position",
    )


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return daily_facts(read_table(spark, folder, SEARCH_PAGES))


def _sums(suffix: str = "", only: Column | None = None) -> list[Column]:
    """Clicks, impressions and the weight of the positions, over the rows that ``only`` holds for."""
    parts = {"clicks": F.col("clicks"), "impressions": F.col("impressions"), "_weight": F.col("position") * F.col("impressions")}
    chosen = {name: part if only is None else F.when(only, part) for name, part in parts.items()}
    return [F.coalesce(F.sum(part), F.lit(0.0)).alias(name + suffix) for name, part in chosen.items()]


def _per_impression(total: str, suffix: str = "") -> Column:
    impressions = F.col("impressions" + suffix)
    return F.when(impressions != 0, F.col(total + suffix) / impressions)


# ---------------------------------------------------------------- reports by chosen dimensions

# Dimensions by the names that the search service gives them.
SEARCH_DIMENSIONS = {
    "date": "record_date", "country": "country_iso_code", "device": "device", "page": "landing_page_full", "query": "query",
}
STANDARD_REPORTS = (("query",), ("date",), ("date", "page"), ("country", "device"), ("page", "query"))


def search_reports(
    facts: DataFrame,
    reports: Sequence[Sequence[str]] = STANDARD_REPORTS,
    start: dt.date = REPORT_START,
    end: dt.date = REPORT_END,
) -> DataFrame:
    """Clicks, impressions, click-through rate and position per site by each choice of dimensions, from one pass.

    ``report`` names a row's report by its dimensions, such as ``page,query``; columns of dimensions that a report lacks
    are null.  A null value of a dimension is a group of its own.  Reports with a query have its intent flags.
    """
    names = list(SEARCH_DIMENSIONS)
    if unknown := {name for report in reports for name in report} - set(names):
        raise ValueError(f"unknown search dimensions: {sorted(unknown)}")
    columns = list(SEARCH_DIMENSIONS.values())
    in_range = facts.where(F.col("record_date").between(F.lit(start), F.lit(end)))
    source = in_range.withColumn("landing_page_full", F.col("page"))
    sets = [["site_id", *(SEARCH_DIMENSIONS[name] for name in report)] for report in reports]
    grouped = source.groupingSets([[F.col(c) for c in chosen] for chosen in sets], "site_id", *columns).agg(
        F.grouping_id().alias("_left_out"), *_sums()
    )
    # A bit of the grouping id is set for each column that a report leaves out, the last column having the lowest.
    report = F.lit(None).cast("string")
    for chosen in reports:
        left_out = sum(1 << (len(names) - 1 - i) for i, name in enumerate(names) if name not in chosen)
        report = F.when(F.col("_left_out") == left_out, F.lit(",".join(chosen))).otherwise(report)
    query = F.col("query")

    def flag(test: Column) -> Column:
        return F.when(query.isNotNull(), test)

    return grouped.select(
        report.alias("report"), "site_id", *columns,
        flag(intent.is_question(query)).alias("is_question"),
        flag(intent.is_transactional(query)).alias("is_transactional"),
        flag(intent.is_investigation(query)).alias("is_investigation"),
        "clicks", "impressions", _per_impression("clicks").alias("ctr"), _per_impression("_weight").alias("position"),
    )


def run_search_reports_by_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return search_reports(_facts(spark, folder))


# ---------------------------------------------------------------- categories of queries

def search_demand_by_category(
    facts: DataFrame, rules: Mapping[str, Mapping[str, str]] = labels.PRODUCT_CATEGORY_RULES
) -> DataFrame:
    """Queries, clicks and impressions per site and category of the query, with each query labelled in three ways.

    ``first word`` takes the query's first word; ``regex`` the first nested rule that matches; ``separate_regex`` tests
    categories and subcategories as two lists of their own.  Each query is labelled once, not once per fact.
    """
    queries = facts.where(F.col("query").isNotNull()).groupBy("site_id", "query").agg(
        F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions")
    )
    query, (category_rules, subcategory_rules) = F.col("query"), labels.separate_category_rules(rules)
    nested = labels.category_and_subcategory(query, rules)

    def label(mode: str, category: Column, subcategory: Column) -> Column:
        return F.struct(
            F.lit(mode).alias("category_function"), category.alias("category"), subcategory.alias("subcategory")
        )

    modes = F.array(
        label("first word", labels.first_word(query), F.lit("")),
        label("regex", nested["category"], nested["subcategory"]),
        label(
            "separate_regex",
            labels.first_matching_label(query, category_rules),
            labels.first_matching_label(query, subcategory_rules),
        ),
    )
    labelled = queries.select("site_id", "clicks", "impressions", F.explode(modes).alias("_l"))
    return labelled.select("site_id", "_l.*", "clicks", "impressions").groupBy(
        "site_id", "category_function", "category", "subcategory"
    ).agg(F.count("*").alias("queries"), F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"))


def run_search_demand_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return search_demand_by_category(_facts(spark, folder))


# ---------------------------------------------------------------- pages and queries

def competing_pages(facts: DataFrame) -> DataFrame:
    """Queries that bring up several pages of one site, with each page's rank and share of the query's clicks."""
    known = facts.where(F.col("query").isNotNull() & F.col("landing_page").isNotNull())
    per_page = known.groupBy("site_id", "query", "landing_page").agg(*_sums()).where(F.col("impressions") > 0)
    of_query = Window.partitionBy("site_id", "query")
    order = of_query.orderBy(F.desc("clicks"), F.desc("impressions"), "landing_page")
    ranked = per_page.withColumns(
        {
            "pages": F.count("*").over(of_query),
            "_clicks": F.sum("clicks").over(of_query),
            "page_rank": F.row_number().over(order).cast("long"),
        }
    )
    return ranked.where(F.col("pages") > 1).select(
        "site_id", "query", "landing_page", "pages", "page_rank", "clicks", "impressions",
        _per_impression("_weight").alias("position"),
        F.when(F.col("_clicks") != 0, F.col("clicks") / F.col("_clicks")).alias("click_share"),
    )


def run_competing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return competing_pages(_facts(spark, folder))


def expected_search_clicks(facts: DataFrame, edges: Sequence[float] = POSITION_BAND_EDGES) -> DataFrame:
    """Clicks of each page and query next to those that its positions would earn at the site's usual rates.

    The usual rate of a position band is the site's clicks in it over its impressions in it.
    """
    seen = facts.where((F.col("position") > 0) & (F.col("impressions") > 0))
    banded = seen.withColumn("_band", band_index(F.col("position"), edges))
    per_band = banded.groupBy("site_id", "landing_page", "query", "_band").agg(*_sums())
    rates = banded.groupBy("site_id", "_band").agg((F.sum("clicks") / F.sum("impressions")).alias("_rate"))
    expected = per_band.join(rates, ["site_id", "_band"]).withColumn("_expected", F.col("impressions") * F.col("_rate"))
    totals = expected.groupBy("site_id", "landing_page", "query").agg(
        *(F.sum(c).alias(c) for c in ("clicks", "impressions", "_weight")), F.sum("_expected").alias("expected_clicks")
    )
    return totals.select(
        "site_id", "landing_page", "query", "clicks", "impressions", _per_impression("_weight").alias("position"),
        "expected_clicks",
    )


def run_expected_search_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return expected_search_clicks(_facts(spark, folder))


def search_year_comparison(facts: DataFrame, before: int = 2023, after: int = 2024) -> DataFrame:
    """Clicks, impressions and position of each page and query in two years, and whether it is new, lost or kept."""
    year = F.year("record_date")
    found = facts.where(year.isin(before, after)).groupBy("site_id", "landing_page", "query").agg(
        *_sums("_before", year == before), *_sums("_after", year == after),
        F.count_if(year == before).alias("_rows_before"), F.count_if(year == after).alias("_rows_after"),
    )
    status = F.when(F.col("_rows_before") == 0, "new").when(F.col("_rows_after") == 0, "lost").otherwise("kept")
    return found.select(
        "site_id", "landing_page", "query", "clicks_before", "clicks_after",
        (F.col("clicks_after") - F.col("clicks_before")).alias("clicks_change"), "impressions_before", "impressions_after",
        _per_impression("_weight", "_before").alias("position_before"),
        _per_impression("_weight", "_after").alias("position_after"), status.alias("status"),
    )


def run_search_year_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return search_year_comparison(_facts(spark, folder))
