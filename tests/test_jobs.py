"""Job-level behaviour: keyword matching, merges, streams, approximations and plan shape."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from webmetrics.plans import inspection, keywords, search, traffic
from webmetrics.plans import reference_sql
from webmetrics.sources.tables import read_table
from webmetrics.streaming import hits as stream_hits

T0 = dt.datetime(2024, 5, 1, 10, 0, 0)


def _series(n, start_year=2023):
    return [{"monthly_searches": str(100 + i), "year": start_year + (i + 1) // 12, "month": 2 + (i + 1) % 12} for i in range(n)]


def _keyword_tables(spark, endpoint, payload, requested):
    # Made-up keyword-service pages and requests for the test.
    pages = spark.createDataFrame(
        [("kw-1", None, 0, T0, ["GBR"], endpoint, None, json.dumps(payload))],
        "request_id string, site_id string, page_no int, fetched_at timestamp_ntz, location_codes array<string>, "
        "endpoint string, error string, payload string",
    )
    reqs = spark.createDataFrame(
        [("kw-1", k, ["GBR"], lang, T0) for k, lang in requested],
        "request_id string, keyword string, location_codes array<string>, language_id string, requested_at timestamp_ntz",
    )
    return pages, reqs


def test_plan_matching_statuses(spark):
    metrics = {"keyword_metrics": {"avg_monthly_searches": "5", "competition": "LOW", "competition_index": "3",
                                   "monthly_search_volumes": _series(3)}}
    payload = {"metrics": [{"search_query": "a", **metrics}, {"search_query": "c", **metrics}]}
    long_kw = " ".join(["w"] * 11)
    pages, reqs = _keyword_tables(spark, "plan_historical", payload, [("a!", "1000"), ("a?", None), ("b", "1000"), (long_kw, "1000")])
    met, mon = keywords.keyword_plan(pages, reqs)
    got = {(r["query"], r["keyword"]): r["status"] for r in met.collect()}
    assert got == {("a", "a!"): "OBTAINED", ("a", "a?"): "OBTAINED", ("b", "b"): "NOT OBTAINED",
                   (long_kw, long_kw): "NOT OBTAINED", ("c", ""): "ADDITIONAL"}
    eligible = {r["cleaned"] for r in keywords.eligible_keywords(reqs).collect()}
    assert eligible == {"a", "b"}
    not_obtained = met.where(F.col("keyword") == "b").first()
    assert not_obtained["volume_trend"] == [] and not_obtained["volume"] is None and not_obtained["competition"] == ""
    latest = {r["record_date"] for r in mon.where(F.col("competition").isNotNull()).collect()}
    assert len(latest) == 1


def test_history_adds_missing_requested_keywords(spark):
    payload = {"results": [
        {"text": "red tent", "close_variants": ["red tents", "red tent"],
         "keyword_metrics": {"avg_monthly_searches": 7, "competition": "HIGH", "monthly_search_volumes": _series(12)}},
        {"text": "blue tent", "keyword_metrics": {"avg_monthly_searches": "0", "monthly_search_volumes": []}},
    ]}
    pages, reqs = _keyword_tables(spark, "historical", payload, [("red tent", "1000"), ("green tent", "1000")])
    met, mon = keywords.keyword_history(pages, reqs)
    got = {(r["query"], r["keyword"]): (r["status"], r["volume_trend"]) for r in met.collect()}
    assert got[("red tent", "red tent")][0] == "OBTAINED"
    assert got[("red tent", "red tents")][0] == "OBTAINED"
    assert got[("blue tent", "blue tent")] == ("NO_VOLUME_DATA", [0] * 12)
    assert got[("", "green tent")] == ("NOT_OBTAINED", [0] * 12)
    zero_months = sorted(r["record_date"] for r in mon.where(F.col("keyword") == "green tent").collect())
    assert zero_months[0] == dt.date(2023, 5, 15) and zero_months[-1] == dt.date(2024, 4, 15) and len(zero_months) == 12
    per_key = mon.groupBy("query", "keyword").agg(F.count_if(F.col("competition").isNotNull()).alias("n")).collect()
    assert all(r["n"] == 1 for r in per_key if r["keyword"] == "red tent")


def test_url_index_status_merge_is_order_free(spark, small_dir):
    pages = read_table(spark, small_dir, "inspection_pages").cache()
    table = tempfile.mkdtemp(prefix="run-index-")
    for i, b in enumerate(pages.randomSplit([0.5, 0.5], seed=9)):
        inspection.merge_url_index_status(b, table, f"b{i}")
    inspection.merge_url_index_status(pages, table, "again")
    expected = duckdb_rows(small_dir, reference_sql("upsert_url_index_status"))
    assert_same_rows(inspection.read_url_index_status(spark, table), expected)
    compacted = tempfile.mkdtemp(prefix="run-index-compact-")
    inspection.compact_url_index_status(spark, table, compacted)
    inspection.merge_url_index_status(pages, compacted, "after")
    assert_same_rows(inspection.read_url_index_status(spark, compacted), expected)


def _split_table(src_folder, dst_folder, name, parts, extra_rows_from=None):
    """Copy a landed table as a folder of several files (test-built input for the streams)."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    out = os.path.join(dst_folder, f"{name}.parquet")
    os.makedirs(out, exist_ok=True)
    n = table.num_rows
    step = -(-n // parts)
    files = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = os.path.join(out, f"part-{i:04d}.parquet")
        files.append((path, chunk))
    return files


def test_streams_survive_restart_and_late_copies(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-stream-")
    landing = os.path.join(work, "landing")
    files = _split_table(small_dir, landing, "traffic_hits", 4)
    late = files[0][1].slice(0, 50)
    for path, chunk in files[:2]:
        pq.write_table(chunk, path)
    clean_out, clean_ck = os.path.join(work, "clean"), os.path.join(work, "clean_ck")
    hourly_out, hourly_ck = os.path.join(work, "hourly"), os.path.join(work, "hourly_ck")
    stream_hits.run_clean_hits_stream(spark, landing, clean_out, clean_ck, max_files_per_trigger=1)
    stream_hits.run_hourly_traffic_stream(spark, landing, hourly_out, hourly_ck, max_files_per_trigger=1)
    for path, chunk in files[2:]:
        pq.write_table(chunk, path)
    pq.write_table(late, os.path.join(landing, "traffic_hits.parquet", "part-late.parquet"))
    stream_hits.run_clean_hits_stream(spark, landing, clean_out, clean_ck, max_files_per_trigger=1)
    stream_hits.run_hourly_traffic_stream(spark, landing, hourly_out, hourly_ck, max_files_per_trigger=1)
    stream_hits.run_clean_hits_stream(spark, landing, clean_out, clean_ck)
    assert_same_rows(spark.read.parquet(clean_out), duckdb_rows(small_dir, reference_sql("stream_traffic_hits_dedupe")))
    assert_same_rows(stream_hits.read_hourly_traffic(spark, hourly_out), duckdb_rows(small_dir, reference_sql("stream_hourly_traffic")))


def test_hourly_stream_keys_hits_by_a_number(spark, tmp_path):
    """Made-up hits: copies, an unknown visitor, a minute that doesn't exist, early years and times that are no hours."""
    rows = [
        (1, "s", "202401020359", "ann", 1.0, 5.0), (1, "s", "202401020359", "ann", 1.0, 5.0), (2, "s", "202401020399", None, None, -2.0),
        (3, "s", "098701020300", "ann", 1.0, None), (4, "s", "202401022400", "ann", 1.0, 5.0), (5, "s", "(other)", "ann", 1.0, 5.0),
        (6, None, "202401020300", "bob", 1.0, 1.0),
    ]
    columns = "hit_id long, site_id string, dateHourMinute string, clientId string, sessions double, itemRevenue double"
    hits = spark.createDataFrame(rows, columns).withColumn("transactions", F.lit(0.0))
    hits.write.parquet(str(tmp_path / "traffic_hits.parquet"))
    for keyed in (stream_hits.hourly_hit_totals(hits), stream_hits.hourly_visitor_counts(hits)):
        assert dict(keyed.dtypes)["hour"] == "bigint"
    stream_hits.run_hourly_traffic_stream(spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    got = {(r.site_id, str(r.hour_start), r.hits, r.visitors, r.sessions, r.item_revenue) for r in stream_hits.read_hourly_traffic(spark, str(tmp_path / "out")).collect()}
    assert got == {
        ("s", "2024-01-02 03:00:00", 2, 1, 1.0, 3.0), ("s", "0987-01-02 03:00:00", 1, 1, 1.0, 0.0), (None, "2024-01-02 03:00:00", 1, 0, 1.0, 1.0),
    }


def _within(approx, exact):
    return abs(approx - exact) <= 0.05 * exact


def test_approximate_users_within_five_percent(spark, small_dir):
    got = traffic.run_approx_users_by_landing_page(spark, small_dir).collect()
    exact = duckdb_rows(small_dir, """
        WITH h AS (SELECT DISTINCT hit_id, site_id, split_part(landingPagePlusQueryString, '?', 1) AS c, clientId FROM traffic_hits)
        SELECT site_id, CASE WHEN regexp_matches(c, '^(?:https?://)?[^/]*(/.*)') THEN regexp_extract(c, '^(?:https?://)?[^/]*(/.*)', 1)
               ELSE c END AS landing_page, count(*) AS hits, count(DISTINCT clientId) AS users FROM h GROUP BY ALL""")
    want = {(r.site_id, r.landing_page): (r.hits, r.users) for r in exact.itertuples()}
    assert len(got) == len(want)
    for r in got:
        hits, users = want[(r["site_id"], r["landing_page"])]
        assert r["hits"] == hits and _within(r["users_approx"], users)


def test_approximate_queries_within_five_percent(spark, small_dir):
    got = search.run_approx_distinct_queries(spark, small_dir).collect()
    rows = search.S.search_rows(read_table(spark, small_dir, "search_pages"))
    exact = rows.where(F.col("record_date").isNotNull() & F.col("query").isNotNull()).groupBy(
        "site_id", F.trunc("record_date", "month").alias("month")).agg(F.count_distinct("query").alias("q"))
    want = {(r["site_id"], r["month"]): r["q"] for r in exact.collect()}
    assert len(got) == len(want)
    assert all(_within(r["queries_approx"], want[(r["site_id"], r["month"])]) for r in got)


def test_volume_forecast_methods(spark):
    rows = []
    for m in range(24):
        month = dt.date(2023 + m // 12, m % 12 + 1, 15)
        rows.append(("GBR", "tent", month, 100 + (50 if m >= 12 else 0)))
    rows.append(("GBR", "new", dt.date(2024, 12, 15), 40))
    rows.append(("GBR-USA", "tent", dt.date(2024, 12, 15), 1))
    monthly = spark.createDataFrame(rows, "country_iso_code string, keyword string, record_date date, volume bigint")
    got = {(r["keyword"], r["horizon"]): r for r in keywords.volume_forecast(monthly).collect()}
    assert got[("tent", 1)]["method"] == "seasonal_trend"
    # Last January (150) scaled by the latest quarter over the same quarter a year earlier (450 / 300).
    assert got[("tent", 1)]["forecast_volume"] == pytest.approx(150.0 * 450.0 / 300.0)
    assert got[("tent", 1)]["forecast_month"] == dt.date(2025, 1, 15)
    assert got[("new", 2)]["method"] == "recent_mean" and got[("new", 2)]["forecast_volume"] == 40.0
    assert all(r["country_iso_code"] == "GBR" for r in got.values())


FORBIDDEN = ["BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_analytics_report_clauses_and_top_k(spark, small_dir):
    hits = read_table(spark, small_dir, "traffic_hits")
    cc = read_table(spark, small_dir, "country_codes")
    mobile = {"operator": "OR", "filters": [
        {"dimension": "deviceCategory", "operator": "EXACT", "expressions": ["mobile", "tablet"], "caseSensitive": True}]}
    revenue = {"filters": [{"metric": "item_revenue", "operator": "GREATER_THAN", "comparisonValue": 0}]}
    got = traffic.analytics_report(hits, cc, ["countryId"], [["ga:itemRevenue"], "hits"], dimension_clauses=[mobile],
                                   metric_clauses=[revenue], order_by_metric="itemRevenue", limit=5)
    expected = duckdb_rows(small_dir, """
        WITH h AS (SELECT DISTINCT hit_id, countryId, itemRevenue, dateHourMinute FROM traffic_hits
                   WHERE deviceCategory IN ('mobile', 'tablet') AND regexp_full_match(dateHourMinute, '[0-9]{12}')),
        cc AS (SELECT alpha_2, min(alpha_3) AS alpha_3 FROM country_codes GROUP BY 1),
        g AS (SELECT coalesce(cc.alpha_3, 'ZZZ') AS country_iso_code, sum(coalesce(itemRevenue, 0)) AS item_revenue,
                     count(*) AS hits FROM h LEFT JOIN cc ON h.countryId = cc.alpha_2 GROUP BY 1)
        SELECT * FROM g WHERE item_revenue > 0 ORDER BY item_revenue DESC, country_iso_code LIMIT 5""")
    have = [tuple(r) for r in got.collect()]
    want = [tuple(r) for r in expected.itertuples(index=False)]
    assert [(c, h) for c, _, h in have] == [(c, h) for c, _, h in want]
    assert [v for _, v, _ in have] == pytest.approx([v for _, v, _ in want])
    with pytest.raises(ValueError):
        traffic.analytics_report(hits, cc, ["date"], ["sessions"], start=dt.date(2024, 2, 1), end=dt.date(2024, 1, 1))


def test_volume_forecast_ignores_months_that_one_year_lacks(spark):
    months = [dt.date(2023 + m // 12, m % 12 + 1, 15) for m in range(24)]
    rows = [("GBR", "lamp", m, 100) for m in months if m not in (dt.date(2024, 11, 15), dt.date(2024, 10, 15))]
    monthly = spark.createDataFrame(rows, "country_iso_code string, keyword string, record_date date, volume bigint")
    assert {r["forecast_volume"] for r in keywords.volume_forecast(monthly).collect()} == {100.0}
