"""Table operators against brute-force versions on small built tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from webmetrics.operators.bands import POSITION_BAND_EDGES, band_index
from webmetrics.operators.components import connected_components
from webmetrics.operators.dedupe import earliest_by, latest_by
from webmetrics.operators.joins import null_safe_join
from webmetrics.operators.ranking import dense_row_id, top_k_per_group
from webmetrics.plans.search import position_bands


def test_dense_row_id_over_many_ranges(spark):
    rnd = random.Random(7)
    ids = rnd.sample(range(10**12), 3000)
    df = spark.createDataFrame([(i, f"s{i % 5}") for i in ids], "hit_id bigint, site_id string")
    got = dense_row_id(spark, df, "hit_id", rows_per_range=200).collect()
    expected = {h: n for n, h in enumerate(sorted(ids))}
    assert len(got) == len(ids)
    assert {r["hit_id"]: r["row_id"] for r in got} == expected


def test_dense_row_id_empty(spark):
    df = spark.createDataFrame([], "hit_id bigint, site_id string")
    assert dense_row_id(spark, df, "hit_id").count() == 0


def test_top_k_matches_full_sort_with_a_hot_group(spark):
    rnd = random.Random(3)
    rows = [("hot", f"/p{i}", float(rnd.randint(-50, 500))) for i in range(2000)]
    rows += [("cold", f"/q{i}", float(rnd.randint(0, 9))) for i in range(5)]
    rows += [("hot", None, 500.0)]
    df = spark.createDataFrame(rows, "site_id string, landing_page string, item_revenue double")
    got = top_k_per_group(df, ["site_id"], [F.col("item_revenue").desc(), F.col("landing_page").asc_nulls_last()], 10,
                          ["landing_page"], salt_buckets=16).collect()
    by_site = {}
    for r in rows:
        by_site.setdefault(r[0], []).append(r)
    for site, rs in by_site.items():
        rs.sort(key=lambda r: (-r[2], r[1] is None, r[1] or ""))
        want = [(i + 1, r[1], r[2]) for i, r in enumerate(rs[:10])]
        have = sorted((r["rank"], r["landing_page"], r["item_revenue"]) for r in got if r["site_id"] == site)
        assert have == want


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comps.values() for n in members}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = [f"k{i:03d}" for i in range(300)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(220)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    nodes += [f"c{i:03d}" for i in range(41)]
    e = spark.createDataFrame(edges, "src string, dst string")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {r["node"]: r["component"] for r in connected_components(e, n).collect()}
    assert got == _union_find(edges, nodes)


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([("s", "/a", None, 1.0), ("s", "/b", "x", 2.0)], "site_id string, lp string, p string, sessions double")
    right = spark.createDataFrame([("s", "/a", None, 5.0), ("s", "/c", None, 7.0)], "site_id string, lp string, p string, sessions double")
    got = sorted(tuple(r) for r in null_safe_join(left, right, ["site_id", "lp", "p"]).collect())
    assert got == [("s", "/a", None, 1.0, 5.0), ("s", "/b", "x", 2.0, None), ("s", "/c", None, None, 7.0)]


def test_position_bands_right_closed_with_empty_bands(spark):
    rows = [("s", 0.0, 1.0, 10.0), ("s", 5.0, 1.0, 10.0), ("s", 5.1, 2.0, 20.0), ("s", 81.0, 3.0, 30.0), ("s", None, 9.0, 9.0)]
    df = spark.createDataFrame(rows, "site_id string, position double, clicks double, impressions double")
    got = {r["position"]: (r["queries"], r["clicks"], r["impressions"], r["lo"], r["hi"]) for r in position_bands(df, df).collect()}
    assert got["(0, 5]"] == (1, 1.0, 10.0, 0.0, 5.0)
    assert got["(5, 10]"] == (1, 2.0, 20.0, 5.0, 10.0)
    assert got["(80, inf]"] == (1, 3.0, 30.0, 80.0, float("inf"))
    assert got["(10, 20]"][:3] == got["(20, 40]"][:3] == got["(40, 80]"][:3] == (0, 0.0, 0.0)
    assert sum(v[0] for v in got.values()) == 3


def test_band_index_edges(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 0.01, 5.0, 80.0, 80.5, -1.0]], "p double")
    got = [r[0] for r in df.select(band_index(F.col("p"), POSITION_BAND_EDGES)).collect()]
    assert got == [None, 0, 0, 4, 5, None]


def test_latest_by_is_order_free(spark):
    rows = [("u", 3, "r1", "a"), ("u", 3, "r2", "b"), ("u", 1, "r9", "c"), ("v", 2, "r1", None)]
    df = spark.createDataFrame(rows, "k string, t int, r string, x string")
    got = {r["k"]: (r["t"], r["r"], r["x"]) for r in latest_by(df, ["k"], ["t", "r"], ["t", "r", "x"]).collect()}
    assert got == {"u": (3, "r2", "b"), "v": (2, "r1", None)}


def test_earliest_by_matches_brute_force_with_nulls_last(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        key = rng.choice(["a", "b", "c", None])
        # One hot key holds most rows, with many ties on the ordering columns.
        if rng.random() < 0.6:
            key = "hot"
        rows.append((key, rng.choice([1, 2, 3]), rng.choice(["x", "y", None]), f"v{i:04d}"))
    df = spark.createDataFrame(rows, "k string, t int, s string, v string").repartition(7)
    got = {r["k"]: (r["t"], r["s"], r["v"]) for r in
           earliest_by(df, ["k"], [F.col("t"), F.col("s").isNull(), F.col("s")]).collect()}
    want = {}
    for k, t, s_, v in rows:
        rank = (t, s_ is None, s_ or "", v)
        if k not in want or rank < want[k][0]:
            want[k] = (rank, (t, s_, v))
    assert got == {k: w[1] for k, w in want.items()}
