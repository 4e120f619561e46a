"""Column rules on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from webmetrics.functions import dates, hits, intent, labels, series, text, urls


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def many(spark, expr, values, schema="v string"):
    rows = spark.createDataFrame([(v,) for v in values], schema).select("v", expr(F.col("v")).alias("r")).collect()
    return {r["v"]: r["r"] for r in rows}


def test_snake_case(spark):
    got = many(spark, text.snake_case, ["itemRevenue", "goal1Completions", "CTR", "date", "", "A"])
    assert got == {"itemRevenue": "item_revenue", "goal1Completions": "goal1_completions", "CTR": "c_t_r",
                   "date": "date", "": "", "A": "a"}


@pytest.mark.parametrize("url,path,param,nodomain", [
    ("https://www.example.com/a/b?x=1?y", "/a/b", "x=1", "/a/b?x=1?y"),
    ("https://example.com", "//example.com", None, "//example.com"),
    ("(not set)", "(not set)", None, "(not set)"),
    ("https://e.com/a#top", "/a#top", None, "/a#top"),
    ("https://e.com?x=/y", "//e.com", "x=/y", "/y"),
    ("/Sale Items/TENT/?q=é", "/Sale Items/TENT/", "q=é", "/Sale Items/TENT/?q=é"),
    (None, None, None, None),
])
def test_url_parts(spark, url, path, param, nodomain):
    df = spark.createDataFrame([(url,)], "u string")
    r = df.select(urls.url_path(F.col("u")).alias("p"), urls.url_parameter(F.col("u")).alias("q"),
                  urls.strip_host(F.col("u")).alias("n")).first()
    assert (r["p"], r["q"], r["n"]) == (path, param, nodomain)


def test_landing_page_split_drops_host_first(spark):
    full = one(spark, urls.strip_host, "https://e.com?x=/y")
    assert full == "/y"
    assert one(spark, lambda c: urls.url_parameter(urls.strip_host(c)), "https://e.com?x=/y") is None


def test_path_sections(spark):
    got = {v: (a, b) for v, a, b in spark.createDataFrame([("/shoes/red/1",), ("/",), ("(not set)",), ("//h.example/a",)], "v string")
           .select("v", urls.path_section(F.col("v"), 1), urls.path_section(F.col("v"), 2)).collect()}
    assert got == {"/shoes/red/1": ("shoes", "red"), "/": ("", ""), "(not set)": ("", ""), "//h.example/a": ("", "h.example")}


def test_source_medium(spark):
    rows = spark.createDataFrame([("google / organic",), ("(direct)",), ("a.com/x / referral",), (None,), (" google /  organic ",), ("\tbing\t/\tcpc / x",)], "v string")
    got = {r[0]: (r[1], r[2]) for r in rows.select("v", hits.source_of(F.col("v")), hits.medium_of(F.col("v"))).collect()}
    assert got["google / organic"] == ("google", "organic")
    assert got["(direct)"] == ("(direct)", None)
    assert got["a.com/x / referral"] == ("a.com", "x")
    assert got[None] == (None, None)
    assert got[" google /  organic "] == ("google", "organic")
    assert got["\tbing\t/\tcpc / x"] == ("bing", "cpc")


def test_flags_never_null(spark):
    df = spark.createDataFrame([(None, None, None, None, None, None)],
                               "s string, m string, u string, st string, se string, q double")
    r = df.select(hits.is_google_organic(F.col("s"), F.col("m")), hits.is_new_user(F.col("u")),
                  hits.is_shopping_stage_all(F.col("st")), hits.has_site_search(F.col("se")), hits.has_item(F.col("q"))).first()
    assert list(r) == [False] * 5
    assert one(spark, lambda c: hits.flag_to_int(c == "x"), None) == 0
    assert one(spark, lambda c: hits.is_google_organic(hits.source_of(c), hits.medium_of(c)), "Google / Organic") is False


def test_clean_product_name(spark):
    got = many(spark, text.clean_product_name, [" Red-Shoe_X &amp; Co ", "a\\u00e9b", "\tTent  Pro\t", "(not set)", "Überzug"])
    assert got[" Red-Shoe_X &amp; Co "] == "red shoe x & co"
    assert got["a\\u00e9b"] == "a b"
    assert got["\tTent  Pro\t"] == "tent pro"
    assert got["(not set)"] == "(not set)"
    assert got["Überzug"] == "überzug"


def test_parse_compact_date(spark):
    got = many(spark, dates.parse_compact_date, ["20230102", "(other)", "20230230", "2023010", None])
    assert got == {"20230102": dt.date(2023, 1, 2), "(other)": None, "20230230": None, "2023010": None, None: None}


def test_year_week_examples(spark):
    got = many(spark, dates.parse_year_week, ["202301", "202300", "202400", "202401", "202501", "20231", "202354", "2023ab"])
    assert got == {"202301": dt.date(2023, 1, 2), "202300": dt.date(2022, 12, 26), "202501": dt.date(2025, 1, 6),
                   "202400": dt.date(2024, 1, 1), "202401": dt.date(2024, 1, 1),
                   "20231": None, "202354": None, "2023ab": None}


def test_year_week_matches_python_week_numbering(spark):
    values = [f"{y}{w:02d}" for y in range(2000, 2041) for w in range(0, 54)]
    got = many(spark, dates.parse_year_week, values)
    for v in values:
        expected = dt.datetime.strptime(v + "1", "%Y%W%w").date()
        assert got[v] == expected, v


@pytest.mark.parametrize("zone", ["UTC", "Europe/London", "America/New_York"])
def test_date_hour_minute_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("202303260130",), ("(other)",), ("202303261299",)], "v string")
        rows = {r[0]: (r[1], r[2], r[3]) for r in df.select(
            "v", dates.parse_date_hour_minute_date(F.col("v")), dates.time_of_day(F.col("v")),
            dates.date_hour_minute_time(F.col("v")).cast("string")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert rows["202303260130"] == (dt.date(2023, 3, 26), "01:30:00", "2023-03-26 01:30:00")
    assert rows["(other)"][0] is None
    assert rows["202303261299"][0] is None


def test_utc_instant(spark):
    got = many(spark, lambda c: dates.utc_instant_as_ntz(c).cast("string"), ["2024-01-02T03:04:05Z", "2024-01-02T03:04:05.5Z", "bad", None])
    assert got["2024-01-02T03:04:05Z"] == "2024-01-02 03:04:05"
    assert got["2024-01-02T03:04:05.5Z"] == "2024-01-02 03:04:05.5"
    assert got["bad"] is None and got[None] is None


@pytest.mark.parametrize("q,question,transactional,investigation", [
    ("however", True, False, False),
    ("canon", False, False, False),
    ("red shoes?", True, False, False),
    ("guess who's here", False, False, False),
    ("who's there", True, False, False),
    ("costume", False, True, False),
    ("red shoes", False, False, False),
    ("almost", False, False, True),
    ("a vs b", False, False, True),
    ("vs b", False, False, False),
    ("WHAT Is Best", True, False, True),
    ("a v.s. b", False, False, True),
])
def test_intent(spark, q, question, transactional, investigation):
    df = spark.createDataFrame([(q,)], "q string")
    r = df.select(intent.is_question(F.col("q")), intent.is_transactional(F.col("q")), intent.is_investigation(F.col("q"))).first()
    assert tuple(r) == (question, transactional, investigation)


def test_intent_null_query(spark):
    assert one(spark, intent.is_question, None) is None


def test_branded_starts_with(spark):
    got = many(spark, lambda c: intent.starts_with_pattern(c, "alderbrook|alder brook"), ["alderbrook boots", "alder brook", " alderbrook", "best alderbrook", None])
    assert got == {"alderbrook boots": True, "alder brook": True, " alderbrook": False, "best alderbrook": False, None: False}


def test_brand_rules(spark):
    rules = [("acme", "acme")]
    got = many(spark, lambda c: labels.first_matching_label(c, rules), ["acme boot", "red acme boot", None])
    assert got == {"acme boot": "acme", "red acme boot": "other", None: None}
    assert one(spark, labels.first_word, "acme boot") == "acme"
    assert one(spark, labels.first_word, "acme") == "acme"


def test_category_rules(spark):
    df = spark.createDataFrame([("big rucksack",), ("lantern tent",), ("plate",)], "v string")
    c = labels.category_and_subcategory(F.col("v"), labels.PRODUCT_CATEGORY_RULES)
    got = {r[0]: (r[1], r[2]) for r in df.select("v", c["category"], c["subcategory"]).collect()}
    assert got == {"big rucksack": ("outdoor", "bags"), "lantern tent": ("outdoor", "shelter"), "plate": ("other", "other")}


@pytest.mark.parametrize("kw,lang,cleaned", [
    ("Red-Shoes??", "1000", "red shoes"),
    ("men’s $5", "1000", "men's $5"),
    ("Größe", "1001", "größe"),
    ("Größe", "1000", "gr e"),
    ("Größe", None, "gr e"),
    ("a``b", "1000", "a'b"),
    ("  !!!  ", "1000", ""),
    ("tab\tand\nnewline", "1000", "tab and newline"),
])
def test_clean_keyword(spark, kw, lang, cleaned):
    df = spark.createDataFrame([(kw, lang)], "k string, l string")
    assert df.select(text.clean_keyword(F.col("k"), F.col("l"))).first()[0] == cleaned


def test_keyword_word_count(spark):
    got = many(spark, text.keyword_word_count, ["", "a", "a b c"])
    assert got == {"": 0, "a": 1, "a b c": 3}


def _series(spark, values):
    df = spark.createDataFrame([(values,)], "v array<bigint>")
    return df.select(*series.calculated_fields(F.col("v"))).first().asDict()


def test_series_twelve_points(spark):
    r = _series(spark, [10 * i for i in range(1, 13)])
    assert (r["volume"], r["volume_last_month"], r["volume_last_year"]) == (120, 110, 10)
    assert (r["volume_3monthavg"], r["volume_6monthavg"], r["volume_12monthavg"]) == (110.0, 95.0, 65.0)
    assert r["volume_trend_coef"] == pytest.approx(0.154)


def test_series_two_points(spark):
    r = _series(spark, [10, 30])
    assert (r["volume"], r["volume_last_month"], r["volume_last_year"]) == (30, 10, None)
    assert (r["volume_3monthavg"], r["volume_6monthavg"], r["volume_12monthavg"]) == (20.0, 20.0, 20.0)
    assert r["volume_trend_coef"] == 1.0


@pytest.mark.parametrize("values", [[], [0, 0, 0, 0], [7]])
def test_series_trend_null(spark, values):
    assert _series(spark, values)["volume_trend_coef"] is None


def test_series_empty(spark):
    r = _series(spark, [])
    assert all(v is None for v in r.values())


def test_month_enum(spark):
    df = spark.createDataFrame([(2023, 2), (2023, 13), (2023, 1), (2023, 0)], "y int, m int")
    got = [r[0] for r in df.select(series.month_enum_to_date(F.col("y"), F.col("m"))).collect()]
    assert got == [dt.date(2023, 1, 15), dt.date(2023, 12, 15), None, None]


def test_twelve_zero_months(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 31),)], "d date")
    got = df.select(series.twelve_months_before(F.col("d"))).first()[0]
    assert got[0] == dt.date(2023, 3, 15) and got[-1] == dt.date(2024, 2, 15) and len(got) == 12


def test_empty_text_counts_as_a_distinct_value(spark):
    from webmetrics.functions.sketches import approx_distinct

    values = spark.createDataFrame([("",), ("a",), ("a",), (None,)], "v string")
    assert values.agg(approx_distinct("v")).first()[0] == 2


def test_a_report_day_needs_twelve_digits_only(spark):
    from webmetrics.functions import dates

    values = spark.createDataFrame([("202401022575",), ("2024010212",), ("(other)",)], "v string")
    days = [str(r[0]) for r in values.select(dates.date_of_minute(F.col("v"))).collect()]
    assert days == ["2024-01-02", "None", "None"]


def test_partitioned_tables_read_back_as_written(spark, tmp_path):
    from webmetrics.plans.traffic import write_partitioned

    rows = spark.createDataFrame([("0123", 1.5)], "site_id string, clicks double")
    assert [tuple(r) for r in write_partitioned(rows, str(tmp_path / "a"), ["site_id"]).select("site_id", "clicks").collect()] == [("0123", 1.5)]
    assert write_partitioned(rows.limit(0), str(tmp_path / "b"), ["site_id"]).count() == 0
