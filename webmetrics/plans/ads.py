"""Jobs over landed ads query rows (``ad_rows``).

Each row is one result of an ads query; ``resource`` says which nested
structs are set.  Listings keep one row per entity key; when repeated rows of
one key disagree, the smallest combination of their attributes is kept so the
result is deterministic.  Grouping by the key aggregates map-side first, so a
customer holding most campaigns does not gather its raw rows in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webmetrics.sources.tables import AD_ROWS, read_table

CAMPAIGN = "campaign"
AD_GROUP = "ad_group"
AD_GROUP_DAILY = "ad_group_daily"
KEYWORD_PLAN = "keyword_plan"
KEYWORD_PLAN_AD_GROUP = "keyword_plan_ad_group"
KEYWORD_PLAN_AD_GROUP_KEYWORD = "keyword_plan_ad_group_keyword"


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, AD_ROWS)


def _listing(rows: DataFrame, resource: str, key: Column, key_name: str, attrs: dict[str, Column]) -> DataFrame:
    src = rows.where(F.col("resource") == resource)
    packed = F.struct(*[c.alias(n) for n, c in attrs.items()])
    return src.groupBy("customer_id", key.alias(key_name)).agg(F.min(packed).alias("_a")).select(
        "customer_id", key_name, *[F.col(f"_a.{n}").alias(n) for n in attrs]
    )


def campaigns(rows: DataFrame) -> DataFrame:
    out = _listing(rows, CAMPAIGN, F.col("campaign.id"), "id", {"name": F.col("campaign.name")})
    return out.orderBy("customer_id", "id")


def ad_groups(rows: DataFrame, campaign_id: int | None = None) -> DataFrame:
    out = _listing(rows, AD_GROUP, F.col("ad_group.id"), "ad_group_id", {
        "campaign_id": F.col("campaign.id"), "ad_group_name": F.col("ad_group.name"),
    }).select("customer_id", "campaign_id", "ad_group_name", "ad_group_id")
    return out if campaign_id is None else out.where(F.col("campaign_id") == campaign_id)


def keyword_plans(rows: DataFrame) -> DataFrame:
    return _listing(rows, KEYWORD_PLAN, F.col("keyword_plan.id"), "keyword_plan_id", {
        "keyword_plan_name": F.col("keyword_plan.name"), "resource_name": F.col("keyword_plan.resource_name"),
    })


def plan_ad_groups(rows: DataFrame) -> DataFrame:
    return _listing(rows, KEYWORD_PLAN_AD_GROUP, F.col("keyword_plan_ad_group.id"), "ad_group_id", {
        "keyword_plan_name": F.col("keyword_plan.name"),
        "keyword_plan_id": F.col("keyword_plan.id"),
        "ad_group_name": F.col("keyword_plan_ad_group.name"),
        "campaign_name": F.col("keyword_plan_campaign.name"),
        "campaign_id": F.col("keyword_plan_campaign.id"),
    }).select("customer_id", "keyword_plan_name", "keyword_plan_id", "ad_group_name", "ad_group_id", "campaign_name", "campaign_id")


def plan_keywords(rows: DataFrame, plan_resource_name: str | None = None, plan_id: int | None = None) -> DataFrame:
    """Keywords of keyword plans; optionally of one plan by resource name, else by id."""
    src = rows
    if plan_resource_name is not None:
        src = src.where(F.col("keyword_plan.resource_name") == plan_resource_name)
    elif plan_id is not None:
        src = src.where(F.col("keyword_plan.id") == plan_id)
    k = F.col("keyword_plan_ad_group_keyword")
    return _listing(src, KEYWORD_PLAN_AD_GROUP_KEYWORD, k["id"], "keyword_id", {
        "keyword_plan_id": F.col("keyword_plan.id"),
        "keyword_resource_name": k["resource_name"],
        "keyword_text": k["text"],
    }).select("customer_id", "keyword_plan_id", "keyword_id", "keyword_resource_name", "keyword_text")


def monthly_cpc(rows: DataFrame) -> DataFrame:
    """Monthly clicks, impressions, cost and cost per click per customer and campaign."""
    daily = rows.where(F.col("resource") == AD_GROUP_DAILY)
    cost = F.col("metrics.cost_micros")
    agg = daily.groupBy(
        "customer_id", F.col("campaign.id").alias("campaign_id"), F.trunc("segments.date", "month").alias("month")
    ).agg(
        F.sum("metrics.clicks").alias("clicks"),
        F.sum("metrics.impressions").alias("impressions"),
        F.coalesce(F.sum(cost), F.lit(0)).cast("bigint").alias("cost_micros"),
        F.count_if(cost.isNull()).alias("rows_without_cost"),
    )
    return agg.withColumn(
        "cpc_micros", F.when(F.col("clicks") != 0, F.col("cost_micros").cast("double") / F.col("clicks"))
    )


def _written_forms(customer_id: str) -> list[str]:
    """A customer's id as bare digits and as ``123-456-7890``: values that the scan can filter by."""
    digits = "".join(ch for ch in customer_id if ch.isdigit())
    return [digits, f"{digits[:3]}-{digits[3:6]}-{digits[6:]}"]


def ads_report(
    rows: DataFrame,
    resource: str,
    customer_id: str | None,
    dimensions: Sequence[str],
    metrics: Sequence[str] = (),
    date: dt.date | tuple[dt.date, dt.date] | None = None,
    conditions: Sequence[tuple] = (),
    condition_expr: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Fields of one resource for one customer, or for all if it is None, flattened to columns.

    ``customer_id`` may be written with or without dashes, here and in the rows.  Bare
    metric names get ``metrics.``.  A date selects ``segments.date`` equal to
    it, a pair selects the inclusive range.  Each condition is ``(field,
    value)`` or ``(field, op, value)`` with op one of ``=``, ``!=``, ``>``,
    ``>=``, ``<``, ``<=``, ``IN``, ``LIKE``; all conditions and the free
    expression are ANDed.  Dotted paths become ``a/b`` column names and
    ``metrics.x`` becomes ``x``.
    """
    src = rows.where(F.col("resource") == resource)
    if customer_id is not None:
        src = src.where(F.col("customer_id").isin(_written_forms(customer_id)))
    if isinstance(date, tuple):
        src = src.where(F.col("segments.date").between(F.lit(date[0]), F.lit(date[1])))
    elif date is not None:
        src = src.where(F.col("segments.date") == F.lit(date))
    for cond in conditions:
        field, op, value = (cond[0], "=", cond[1]) if len(cond) == 2 else cond
        c = F.col(field)
        op = op.upper()
        test = {
            "=": lambda: c == F.lit(value), "!=": lambda: c != F.lit(value), ">": lambda: c > F.lit(value),
            ">=": lambda: c >= F.lit(value), "<": lambda: c < F.lit(value), "<=": lambda: c <= F.lit(value),
            "IN": lambda: c.isin(list(value)), "LIKE": lambda: c.like(value),
        }[op]()
        src = src.where(test)
    if condition_expr:
        src = src.where(F.expr(condition_expr))
    paths = list(dimensions) + [m if m.startswith("metrics.") else f"metrics.{m}" for m in metrics]

    def name(path: str) -> str:
        return path[len("metrics."):] if path.startswith("metrics.") else path.replace(".", "/")

    out = src.select(*[F.col(p).alias(name(p)) for p in paths])
    return out.limit(limit) if limit is not None else out


def run_ads_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns(_rows(spark, folder))


def run_ads_ad_groups(spark: SparkSession, folder: str) -> DataFrame:
    return ad_groups(_rows(spark, folder))


def run_ads_keyword_plans(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_plans(_rows(spark, folder))


def run_ads_plan_ad_groups(spark: SparkSession, folder: str) -> DataFrame:
    return plan_ad_groups(_rows(spark, folder))


def run_ads_plan_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return plan_keywords(_rows(spark, folder))


def run_ads_monthly_cpc(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_cpc(_rows(spark, folder))


# The daily ad-group report: rows of all customers over two years with clicks, by campaign, ad group and day.
DAILY_REPORT_RANGE = (dt.date(2023, 1, 1), dt.date(2024, 12, 31))


def run_ads_report(spark: SparkSession, folder: str) -> DataFrame:
    return ads_report(
        _rows(spark, folder), AD_GROUP_DAILY, None,
        ["customer_id", "campaign.id", "campaign.name", "ad_group.id", "segments.date"],
        ["clicks", "impressions", "cost_micros"],
        date=DAILY_REPORT_RANGE, conditions=[("metrics.clicks", ">", 0)],
    )
