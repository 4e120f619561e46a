"""Edge cases on small built rows: CSV round trip, location codes, seeds, response types, validation, clauses."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from webmetrics.plans import ads, traffic
from webmetrics.streaming import hits as stream_hits

T0 = dt.datetime(2024, 1, 2, 3, 4, 5)


def test_clause_operators(spark):
    df = spark.createDataFrame([("Mobile Shop",), ("mobile",), ("tablet pro",), (None,)], "d string")

    def keep(f):
        cond = traffic.clause_condition([{"operator": "OR", "filters": [f]}], {"d": F.col("d")}, "dimension")
        return sorted((r[0] for r in df.where(cond).collect()), key=lambda v: (v is None, v or ""))

    assert keep({"dimension": "d", "operator": "PARTIAL", "expressions": ["shop"], "caseSensitive": False}) == ["Mobile Shop"]
    assert keep({"dimension": "d", "operator": "BEGINS_WITH", "expressions": ["mob"], "caseSensitive": True}) == ["mobile"]
    assert keep({"dimension": "d", "operator": "ENDS_WITH", "expressions": ["PRO"], "caseSensitive": False}) == ["tablet pro"]
    assert keep({"dimension": "d", "operator": "REGEXP", "expressions": ["^m"], "caseSensitive": False}) == ["Mobile Shop", "mobile"]
    # A negated test keeps rows whose value is missing: they are not equal to the expression either.
    assert keep({"dimension": "d", "operator": "EXACT", "expressions": ["mobile"], "not": True}) == ["Mobile Shop", "tablet pro", None]
    nums = spark.createDataFrame([(1.0,), (5.0,), (None,)], "m double")
    cond = traffic.clause_condition([{"filters": [{"metric": "m", "operator": "LESS_THAN", "comparisonValue": 3}]}], {"m": F.col("m")}, "metric")
    assert [r[0] for r in nums.where(cond).collect()] == [1.0]
    assert traffic.clause_condition([{"filters": []}, {"filters": [{"metric": "m"}]}], {"m": F.col("m")}, "dimension") is None


def test_ads_report_conditions(spark):
    rows = spark.createDataFrame([
        ("431-870-2256", "ad_group_daily", (1, "C"), (10, "G"), (dt.date(2024, 1, 5),), (3, 100, 50)),
        ("431-870-2256", "ad_group_daily", (1, "C"), (11, "H"), (dt.date(2024, 2, 5),), (0, 10, None)),
        ("999-000-1111", "ad_group_daily", (2, "D"), (12, "I"), (dt.date(2024, 1, 5),), (9, 90, 9)),
    ], "customer_id string, resource string, campaign struct<id: bigint, name: string>, "
       "ad_group struct<id: bigint, name: string>, segments struct<date: date>, "
       "metrics struct<clicks: bigint, impressions: bigint, cost_micros: bigint>")
    out = ads.ads_report(rows, "ad_group_daily", "4318702256", ["ad_group.id", "segments.date"], ["clicks"],
                         date=(dt.date(2024, 1, 1), dt.date(2024, 1, 31)), conditions=[("campaign.id", 1)])
    assert out.columns == ["ad_group/id", "segments/date", "clicks"]
    assert [tuple(r) for r in out.collect()] == [(10, dt.date(2024, 1, 5), 3)]
    daily = ads.monthly_cpc(rows).where(F.col("customer_id") == "431-870-2256").orderBy("month").collect()
    assert [(r["clicks"], r["cost_micros"], r["rows_without_cost"], r["cpc_micros"]) for r in daily] == [(3, 50, 0, 50 / 3), (0, 0, 1, None)]


def test_hours_count_whatever_their_minute(spark):
    times = ["202401010099", "202401012500", "202413010000", "(other)", None, "2024010100"]
    kept = stream_hits._valid_hits(spark.createDataFrame([(t,) for t in times], "dateHourMinute string")).collect()
    assert [row.hour for row in kept] == ["2024010100"]
