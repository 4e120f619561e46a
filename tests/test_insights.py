"""Links, index history, attribution and search reports on small rows that are worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from webmetrics.plans import cross, inspection, links, search_daily, traffic, visitors
from webmetrics.sources.tables import read_table


def _inspections(spark, rows):
    """Made-up inspection calls: site, url, day, verdict (``None``: missing, an exception: a failed call), referring URLs."""
    calls = []
    for i, (site, url, day, verdict, referring) in enumerate(rows):
        status = {"referringUrls": referring} | ({"verdict": verdict} if isinstance(verdict, str) else {})
        error = "timeout" if verdict is TimeoutError else None
        payload = None if error else json.dumps({"inspectionResult": {"indexStatusResult": status}})
        calls.append((site, f"i{i:03}", url, dt.datetime(2024, 1, 1) + dt.timedelta(days=day), error, payload))
    return spark.createDataFrame(
        calls, "site_id string, request_id string, url string, fetched_at timestamp_ntz, error string, payload string"
    )


def _page_rank(n, edges, damping=0.85):
    """The ranks' own equation, solved as one linear system."""
    passed, out = np.zeros((n, n)), np.bincount([src for src, _ in edges], minlength=n)
    for src, dst in edges:
        passed[dst, src] = 1 / out[src]
    passed[:, out == 0] = 1 / n
    return np.linalg.solve(np.eye(n) - damping * passed, np.full(n, (1 - damping) / n))


def test_link_ranks_solve_their_equation(spark):
    rng = np.random.default_rng(1)
    edges = {"a": {(int(s), int(d)) for s, d in rng.integers(0, 40, (90, 2)) ** 2 // 40}, "b": {(0, 1), (1, 2), (2, 0), (2, 3)}}
    rows = []
    for site, own in edges.items():
        for dst in {d for _, d in own}:
            refs = [str(s) for s, d in own if d == dst]
            rows += [(site, str(dst), 0, "PASS", ["old"]), (site, str(dst), 5, "PASS", [*refs, refs[0], None])]
            rows += [(site, str(dst), 9, TimeoutError, [])]
    rows += [("b", "lonely", 0, None, None)]
    got = {(r.site_id, r.url): r for r in links.internal_link_rank(_inspections(spark, rows)).collect()}
    for site, own in edges.items():
        names = sorted({x for e in own for x in map(str, e)} | ({"lonely"} if site == "b" else set()))
        own = {(names.index(str(s)), names.index(str(d))) for s, d in own if s != d}
        ranks = _page_rank(len(names), own)
        assert {url for s, url in got if s == site} == set(names)
        for i, name in enumerate(names):
            row = got[site, name]
            assert row.link_rank == pytest.approx(ranks[i], rel=1e-3)
            assert (row.links_in, row.links_out) == (sum(d == i for _, d in own), sum(s == i for s, _ in own))
    empty = links.internal_link_rank(_inspections(spark, rows).where("false"))
    assert empty.count() == 0


def test_index_changes_skip_failed_calls(spark):
    verdicts = ["PASS", "PASS", TimeoutError, "FAIL", "FAIL", None, None, "PASS"]
    pages = _inspections(spark, [("s", "u", day, v, []) for day, v in enumerate(verdicts)] + [("s", "once", 3, "FAIL", [])])
    got = inspection.index_status_changes(pages).orderBy("changed_at").collect()
    changes = [(r.previous_verdict, r.verdict, r.previous_since.day, r.changed_at.day, r.dropped) for r in got]
    assert changes == [("PASS", "FAIL", 1, 4, True), ("FAIL", None, 4, 6, False), (None, "PASS", 6, 8, False)]


def _hits(spark, rows):
    """Made-up hits: client, time, channel, sessions, revenue; all on one site."""
    columns = (
        "hit_id long, site_id string, clientId string, dateHourMinute string, sessionSourceMedium string, sessions double, "
        "itemRevenue double, transactions double, countryId string, landingPagePlusQueryString string, itemQuantity double"
    )
    full = [(i, "s", *row, 1.0, "GB", "https://s.example/p?x=1", None) for i, row in enumerate(rows)]
    return spark.createDataFrame([*full, full[0]], columns)


def test_revenue_goes_to_the_first_channel(spark):
    hits = _hits(spark, [
        ("ann", "202401020000", "google / organic", 1.0, 5.0), ("ann", "202401010000", "mail / news", 1.0, 7.0),
        ("ann", "202402010000", "mail/news", None, -2.0), ("bob", "202401010000", None, 1.0, 3.0),
        ("bob", "202499990000", "mail / news", 1.0, 100.0), (None, "202401010000", "mail / news", 1.0, 100.0),
    ])
    got = {tuple(r)[1:] for r in visitors.revenue_by_first_channel(hits).collect()}
    assert got == {("mail", "news", 1, 2.0, 3.0, 10.0, 5.0), (None, None, 1, 1.0, 1.0, 3.0, 3.0)}


def test_cohorts_have_a_row_for_every_month(spark):
    hits = _hits(spark, [
        ("ann", "202401020000", None, 1.0, 5.0), ("ann", "202403020000", None, 1.0, 6.0), ("bob", "202401310000", None, 1.0, None),
        ("cat", "202403010000", None, 1.0, 1.0),
    ])
    got = visitors.visitor_retention(hits).orderBy("cohort_month", "months_since").collect()
    assert [(r.cohort_month.month, r.months_since, r.visitors, r.retention, r.item_revenue) for r in got] == [
        (1, 0, 2, 1.0, 5.0), (1, 1, 0, 0.0, 0.0), (1, 2, 1, 0.5, 6.0), (3, 0, 1, 1.0, 1.0),
    ]


def test_cohorts_fill_gaps_and_leave_out_hits_without_a_site(spark):
    hits = _hits(spark, [
        ("ann", "202311020000", None, 1.0, float("nan")), ("ann", "202402020000", None, 1.0, -2.0), ("ann", "202402030000", None, 1.0, 5.0),
        ("bob", "202312010000", None, 1.0, 4.0), ("cat", "202405010000", None, 1.0, 9.0), (None, "202409010000", None, 1.0, 9.0),
    ])
    site = F.when(F.col("clientId") != "cat", F.col("site_id"))
    report = visitors.visitor_retention(hits.withColumn("site_id", site))
    got = report.orderBy("cohort_month", "months_since").collect()
    assert [(str(r.cohort_month), r.months_since, r.cohort_visitors, r.visitors, r.transactions, r.item_revenue) for r in got] == [
        ("2023-11-01", 0, 1, 1, 1.0, 0.0), ("2023-11-01", 1, 1, 0, 0.0, 0.0), ("2023-11-01", 2, 1, 0, 0.0, 0.0),
        ("2023-11-01", 3, 1, 1, 2.0, 3.0), ("2023-12-01", 0, 1, 1, 1.0, 4.0), ("2023-12-01", 1, 1, 0, 0.0, 0.0),
        ("2023-12-01", 2, 1, 0, 0.0, 0.0),
    ]
    assert visitors.visitor_retention(hits.where("false")).count() == 0


def test_cohorts_read_the_hits_for_visits_and_first_months_only(spark, small_dir):
    plan = visitors.run_visitor_retention(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2


FACTS = (
    "site_id string, record_date date, country_iso_code string, device string, page string, landing_page string, "
    "query string, clicks double, impressions double, position double"
)


def test_revenue_is_shared_by_clicks_and_none_is_lost(spark):
    day = dt.date(2024, 1, 1)
    facts = spark.createDataFrame([
        ("s", day, "GBR", "mobile", "x", "/p", "tent", 3.0, 9.0, 1.0), ("s", day, "GBR", "mobile", "x", "/p", "tarp", 1.0, 9.0, 1.0),
        ("s", day, "GBR", "mobile", "x", "/p", "none", 0.0, 9.0, 1.0), ("s", day, "FRA", "mobile", "x", "/p", "tent", 2.0, 9.0, 1.0),
    ], FACTS)
    organic = "google / organic"
    hits = _hits(spark, [("a", "202401010000", organic, 4.0, 8.0), ("b", "(other)", organic, 4.0, 4.0), ("a", "202401010000", "google / cpc", 1.0, 99.0)])
    hits = hits.union(hits.where("hit_id = 1").withColumns({"hit_id": F.lit(9).cast("long"), "countryId": F.lit("US")}))
    codes = spark.createDataFrame([("Britain", "GB", "GBR"), ("America", "US", "USA")], "country string, alpha_2 string, alpha_3 string")
    got = {r.query: tuple(r)[2:] for r in cross.revenue_by_query(facts, hits, codes).collect()}
    assert got == {"tent": (5.0, 9.0, 6.0), "tarp": (1.0, 3.0, 2.0), None: (0.0, 4.0, 4.0)}


def test_search_reports_add_up_to_the_same_totals(spark, small_dir):
    facts = search_daily.daily_facts(read_table(spark, small_dir, "search_pages"))
    reports = search_daily.search_reports(facts).groupBy("site_id", "report").agg(F.sum("clicks"), F.round(F.sum("impressions")))
    totals = {}
    for site, _, *sums in reports.collect():
        totals.setdefault(site, []).append(sums)
    assert totals and all(len(sums) == 5 and all(s == sums[0] for s in sums) for sums in totals.values())
    with pytest.raises(ValueError):
        search_daily.search_reports(facts, [("city",)])


def test_index_state_is_that_of_each_months_end(spark):
    pages = _inspections(spark, [
        ("s", "u", 0, "PASS", []), ("s", "u", 40, "FAIL", []), ("s", "u", 41, "PASS", []), ("s", "u", 70, None, []),
        ("s", "v", 45, "PASS", []), ("other", "w", 0, "PASS", []),
    ])
    hits = _hits(spark, [("a", f"20240{month}010000", "google / organic", 1.0, 1.0) for month in (1, 2, 4)])
    got = cross.site_monthly_overview(hits, spark.createDataFrame([], FACTS), pages).orderBy("month").collect()
    assert [(r.month.month, r.inspected_urls, r.indexed_urls, r.visitors, r.position) for r in got] == [
        (1, 1, 1, 1, None), (2, 2, 2, 1, None), (4, 2, 1, 1, None),
    ]


def test_report_by_hour_has_all_flags(spark):
    hits = _hits(spark, [("a", "202401012359", "google / organic", 1.0, 1.0), ("a", "202401012360", None, 1.0, 1.0)])
    hits = hits.withColumns({"userType": F.lit("New Visitor"), "shoppingStage": F.lit("ALL_VISITS"), "searchUsed": F.lit(None).cast("string")})
    codes = spark.createDataFrame([], "country string, alpha_2 string, alpha_3 string")
    dimensions = ["ga:dateHour", "sessionSourceMedium", "userType", "shoppingStage", "searchUsed"]
    row, = traffic.analytics_report(hits, codes, dimensions, ["itemQuantity"], add_flags=True).collect()
    assert (row.record_date, row.record_time) == (dt.date(2024, 1, 1), "23:00:00")
    assert (row.is_google_organic, row.is_new_user, row.shopping_stage_all, row.has_site_search, row.has_item) == (True, True, True, False, False)
