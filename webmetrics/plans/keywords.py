"""Keyword research jobs over landed keyword-service responses.

Two end-to-end pipelines turn keyword histories into a metrics table (one row
per market, query and keyword) and a monthly table (one row per month):

- the *history* pipeline (``historical`` pages) returns each result with its
  close variants and adds requested keywords that came back under no name;
- the *plan* pipeline (``plan_historical`` pages) matches requested keywords,
  cleaned, to the returned queries and adds unrequested results.

Both keep the first row per key in page order, explode the monthly series,
and put competition on each key's latest month only.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webmetrics.functions import series as V
from webmetrics.functions.text import clean_keyword, keyword_word_count
from webmetrics.operators.components import connected_components
from webmetrics.sources import keywords as K
from webmetrics.sources import search as S
from webmetrics.sources.tables import AD_ROWS, KEYWORD_PAGES, KEYWORD_REQUESTS, SEARCH_PAGES, read_table
from webmetrics.storage import checkpoint_dir, work_dir

OBTAINED = "OBTAINED"
NO_VOLUME_DATA = "NO_VOLUME_DATA"
HISTORY_NOT_OBTAINED = "NOT_OBTAINED"
PLAN_NOT_OBTAINED = "NOT OBTAINED"
ADDITIONAL = "ADDITIONAL"
ZERO_MONTHS = 12
MAX_KEYWORD_CHARS = 70
MAX_KEYWORD_WORDS = 10
_LAST = 2_147_483_647

METRIC_COLUMNS = [
    "date_obtained", "country_iso_code", "query", "keyword", "status", "avg_searches", "competition",
    "competition_index", "low_top_of_page_bid_micros", "high_top_of_page_bid_micros", "volume_trend",
    "volume_trend_coef", "volume", "volume_last_month", "volume_last_year", "volume_3monthavg",
    "volume_6monthavg", "volume_12monthavg", "record_date",
]
MONTHLY_COLUMNS = [
    "country_iso_code", "date_obtained", "query", "keyword", "status", "record_date", "volume", "competition",
    "competition_index",
]
MEASURES = [
    "avg_searches", "competition", "competition_index", "low_top_of_page_bid_micros", "high_top_of_page_bid_micros",
    "volume_trend", "_years", "months",
]


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, KEYWORD_PAGES)


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, KEYWORD_REQUESTS)


def _zeros(n: int = ZERO_MONTHS) -> Column:
    return F.array_repeat(F.lit(0).cast("bigint"), n)


def _empty_ints() -> Column:
    return F.array().cast("array<int>")


# ---------------------------------------------------------------- cleaning

def cleaned_keywords(requests: DataFrame) -> DataFrame:
    """Distinct (keyword, language_id) with the cleaned keyword; a null language is the default."""
    pairs = requests.select("keyword", "language_id").distinct()
    return pairs.select("keyword", "language_id", clean_keyword(F.col("keyword"), F.col("language_id")).alias("cleaned"))


def run_clean_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_keywords(_requests(spark, folder))


def eligible_keywords(requests: DataFrame) -> DataFrame:
    """Distinct cleaned keywords per request that a keyword plan accepts (1-70 chars, at most 10 words)."""
    cleaned = requests.select("request_id", clean_keyword(F.col("keyword"), F.col("language_id")).alias("cleaned"))
    ok = F.length("cleaned").between(1, MAX_KEYWORD_CHARS) & (keyword_word_count(F.col("cleaned")) <= MAX_KEYWORD_WORDS)
    return cleaned.where(ok).distinct()


def run_keyword_eligible(spark: SparkSession, folder: str) -> DataFrame:
    return eligible_keywords(_requests(spark, folder))


# ---------------------------------------------------------------- scans

def history_scan(pages: DataFrame) -> DataFrame:
    parsed = K.parse_keyword_pages(pages, [K.HISTORICAL, K.PLAN_HISTORICAL])
    return K.history_results(parsed)


def run_scan_keyword_history(spark: SparkSession, folder: str) -> DataFrame:
    rows = history_scan(_pages(spark, folder))
    return rows.select(
        "request_id", "endpoint", "location_codes", "position", "date_obtained", "query", "avg_searches", "competition",
        "competition_index", "low_top_of_page_bid_micros", "high_top_of_page_bid_micros", "volume_trend", "months",
    )


def run_volume_trend_coef(spark: SparkSession, folder: str) -> DataFrame:
    rows = history_scan(_pages(spark, folder))
    return rows.select("request_id", "location_codes", "position", V.trend_coefficient(F.col("volume_trend")).alias("volume_trend_coef"))


SCAN_KEY = ["request_id", "location_codes", "position", "query"]


def volume_lags(rows: DataFrame) -> DataFrame:
    """Latest, previous and year-ago points of each returned series, with their differences."""
    v = F.col("volume_trend")
    return rows.select(
        *SCAN_KEY, V.latest(v).alias("volume"), V.nth_last(v, 2).alias("volume_last_month"),
        V.nth_last(v, 12).alias("volume_last_year"),
        (V.latest(v) - V.nth_last(v, 2)).alias("volume_mom"), (V.latest(v) - V.nth_last(v, 12)).alias("volume_yoy"),
    )


def run_volume_lags(spark: SparkSession, folder: str) -> DataFrame:
    return volume_lags(history_scan(_pages(spark, folder)))


def volume_averages(rows: DataFrame) -> DataFrame:
    """Mean of the last 3, 6 and 12 points of each returned series (or of as many as exist)."""
    v = F.col("volume_trend")
    return rows.select(*SCAN_KEY, *[V.mean_of_last(v, n).alias(f"volume_{n}monthavg") for n in (3, 6, 12)])


def run_volume_averages(spark: SparkSession, folder: str) -> DataFrame:
    return volume_averages(history_scan(_pages(spark, folder)))


def monthly_volume(rows: DataFrame) -> DataFrame:
    """One row per returned keyword and series point with a month enum 2..13, dated the 15th."""
    pts = _explode_series(rows)
    return pts.select(*SCAN_KEY, F.col("_point").cast("int").alias("point"), F.col("_rd").alias("record_date"),
                      F.col("_pv").alias("volume"))


def run_keyword_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_volume(history_scan(_pages(spark, folder)))


def keyword_variants(pages: DataFrame) -> DataFrame:
    """One row per returned text and each of its close variants, all carrying the text's measures."""
    results = K.history_results(K.parse_keyword_pages(pages, [K.HISTORICAL]))
    names = F.concat(F.array(F.col("query")), F.coalesce(F.col("close_variants"), F.array().cast("array<string>")))
    return results.select(
        "request_id", "location_codes", "position", "query", "avg_searches", F.posexplode(names).alias("variant_position", "keyword")
    ).select("request_id", "location_codes", "position", F.col("variant_position").cast("int").alias("variant_position"),
             "query", "keyword", F.lit(OBTAINED).alias("status"), "avg_searches")


def run_keyword_variants(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_variants(_pages(spark, folder))


def run_union_markets(spark: SparkSession, folder: str) -> DataFrame:
    rows = history_scan(_pages(spark, folder))
    return rows.select("request_id", "country_iso_code", "position", "query", "avg_searches")


# ---------------------------------------------------------------- shared pipeline steps

def _first_per_key(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key by ``order`` (a min over packed structs, combined map-side)."""
    values = [c for c in rows.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in values])
    return rows.groupBy(*keys).agg(F.min(packed).alias("_w")).select(*keys, *[F.col("_w")[c].alias(c) for c in values])


def _explode_series(rows: DataFrame) -> DataFrame:
    """One row per series point with a month enum 2..13: ``record_date`` is day 15 of that month."""
    pts = rows.select("*", F.explode(K.series_points(F.col("volume_trend"), F.col("_years"), F.col("months"))).alias("_p"))
    return pts.select(
        "*", F.col("_p.point").alias("_point"), F.col("_p.volume").alias("_pv"),
        V.month_enum_to_date(F.col("_p.year"), F.col("_p.month")).alias("_rd"),
    ).where(F.col("_p.month").between(2, 13) & F.col("_rd").isNotNull()).drop("_p")


def _zero_fill_months(rows: DataFrame) -> DataFrame:
    """Twelve zero points for the twelve months before the month the data was obtained."""
    return rows.select(
        "*", F.posexplode(V.twelve_months_before(F.col("date_obtained"))).alias("_point", "_rd")
    ).withColumn("_pv", F.lit(0).cast("bigint"))


def _join_keys(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Left join on ``key``, in which nulls match."""
    right = right.withColumnsRenamed({k: f"_r_{k}" for k in key})
    same = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in key]
    return left.join(right, same, "left").drop(*(f"_r_{k}" for k in key))


def _finish(metrics: DataFrame, monthly: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add the latest month to metrics and competition to each key's latest month."""
    key = ["country_iso_code", "query", "keyword"]
    latest = monthly.groupBy(*key).agg(F.max("record_date").alias("_latest"))
    m = _join_keys(metrics, latest, key)
    metrics_out = m.select(
        *[c for c in METRIC_COLUMNS if c not in ("volume_trend_coef", "volume", "volume_last_month", "volume_last_year",
                                                  "volume_3monthavg", "volume_6monthavg", "volume_12monthavg", "record_date")],
        *V.calculated_fields(F.col("volume_trend")),
        F.col("_latest").alias("record_date"),
    ).select(*METRIC_COLUMNS)
    comp = m.select(*key, "_latest", F.col("competition").alias("_c"), F.col("competition_index").alias("_ci"))
    mo = _join_keys(monthly, comp, key)
    on_latest = F.col("record_date") == F.col("_latest")
    monthly_out = mo.select(
        "country_iso_code", "date_obtained", "query", "keyword", "status", "record_date", "volume",
        F.when(on_latest, F.col("_c")).alias("competition"),
        F.when(on_latest, F.col("_ci")).alias("competition_index"),
    )
    return metrics_out, monthly_out


# ---------------------------------------------------------------- history pipeline

def history_source_rows(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows before dedupe: returned texts and variants, and requested keywords returned under no name."""
    parsed = K.parse_keyword_pages(pages, [K.HISTORICAL])
    results = K.history_results(parsed).withColumn("_market", F.coalesce("country_iso_code", F.lit("")))
    parsed = parsed.withColumn("_market", F.coalesce("country_iso_code", F.lit("")))
    page_id = ["request_id", "page_no", "fetched_at", "_market"]
    names = F.concat(F.array(F.col("query")), F.coalesce(F.col("close_variants"), F.array().cast("array<string>")))
    kw = results.select("*", F.posexplode(names).alias("_vpos", "keyword")).drop("close_variants")
    empty = F.size("volume_trend") == 0
    returned = kw.select(
        *page_id, "date_obtained", "country_iso_code", "query", "keyword",
        F.when(empty, F.lit(NO_VOLUME_DATA)).otherwise(F.lit(OBTAINED)).alias("status"),
        "avg_searches", "competition", "competition_index", "low_top_of_page_bid_micros", "high_top_of_page_bid_micros",
        F.when(empty, _zeros()).otherwise(F.col("volume_trend")).alias("volume_trend"),
        "_years", "months",
        F.col("position").alias("_pos"), F.col("_vpos").cast("int").alias("_vpos"),
        empty.alias("_zero_fill"),
    )
    meta = parsed.select(*page_id, "date_obtained", "country_iso_code")
    asked = requests.select("request_id", "keyword").distinct()
    missing = (
        meta.join(asked, "request_id")
        .join(returned.select(*page_id, "keyword"), [*page_id, "keyword"], "left_anti")
        .select(
            *page_id, "date_obtained", "country_iso_code", F.lit("").alias("query"), "keyword",
            F.lit(HISTORY_NOT_OBTAINED).alias("status"),
            F.lit(0).cast("bigint").alias("avg_searches"), F.lit("").alias("competition"),
            F.lit(None).cast("bigint").alias("competition_index"),
            F.lit(0).cast("bigint").alias("low_top_of_page_bid_micros"),
            F.lit(0).cast("bigint").alias("high_top_of_page_bid_micros"),
            _zeros().alias("volume_trend"), _empty_ints().alias("_years"), _empty_ints().alias("months"),
            F.lit(None).cast("int").alias("_pos"), F.lit(None).cast("int").alias("_vpos"), F.lit(True).alias("_zero_fill"),
        )
    )
    return returned.unionByName(missing)


def keyword_history(pages: DataFrame, requests: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """The history pipeline: (metrics, monthly).

    With ``materialize`` the parsed source rows are checkpointed once, so the
    metrics and monthly branches do not each parse the payloads again.
    """
    src = history_source_rows(pages, requests)
    if materialize:
        src = src.checkpoint()
    key = ["country_iso_code", "query", "keyword"]
    order = [F.col("fetched_at"), F.col("request_id"), F.coalesce("_pos", F.lit(_LAST)), F.coalesce("_vpos", F.lit(_LAST))]
    metrics = _first_per_key(
        src.select(*key, "fetched_at", "request_id", "_pos", "_vpos", "date_obtained", "status", *MEASURES),
        key, order,
    )
    real = _explode_series(src.where(~F.col("_zero_fill")))
    zero = _zero_fill_months(src.where(F.col("_zero_fill")))
    points = real.unionByName(zero).select(
        *key, F.col("_rd").alias("record_date"), "fetched_at", "request_id", "_pos", "_vpos", "_point",
        "date_obtained", "status", F.col("_pv").alias("volume"),
    )
    monthly = _first_per_key(
        points, [*key, "record_date"], [*order, F.col("_point")]
    ).select(*key, "record_date", "date_obtained", "status", "volume")
    return _finish(metrics, monthly)


def _write_pair(spark: SparkSession, name: str, pair: tuple[DataFrame, DataFrame]) -> tuple[DataFrame, DataFrame]:
    base = work_dir(spark, name)
    metrics, monthly = pair
    metrics.write.mode("overwrite").parquet(f"{base}/metrics")
    monthly.write.mode("overwrite").parquet(f"{base}/monthly")
    return spark.read.parquet(f"{base}/metrics"), spark.read.parquet(f"{base}/monthly")


def run_keyword_history(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the history metrics and monthly tables from one run; return both as read back."""
    checkpoint_dir(spark)
    return _write_pair(spark, "keyword_history", keyword_history(_pages(spark, folder), _requests(spark, folder), materialize=True))


def run_keyword_history_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return run_keyword_history(spark, folder)[0]


def run_keyword_history_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return run_keyword_history(spark, folder)[1]


# ---------------------------------------------------------------- plan pipeline

def plan_source_rows(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows before dedupe: OBTAINED and NOT OBTAINED per requested keyword, ADDITIONAL per unrequested query."""
    parsed = K.parse_keyword_pages(pages, [K.PLAN_HISTORICAL])
    results = K.history_results(parsed).withColumn("_market", F.coalesce("country_iso_code", F.lit("")))
    parsed = parsed.withColumn("_market", F.coalesce("country_iso_code", F.lit("")))
    page_id = ["request_id", "page_no", "fetched_at", "_market"]
    meta = parsed.select(*page_id, "date_obtained", "country_iso_code")
    last = results.groupBy(*page_id, "query").agg(
        F.max(F.struct(F.col("position"), *[F.col(c) for c in MEASURES])).alias("_m")
    ).select(*page_id, "query", *[F.col(f"_m.{c}").alias(c) for c in MEASURES])
    asked = requests.select(
        "request_id", "keyword", clean_keyword(F.col("keyword"), F.col("language_id")).alias("cleaned")
    ).distinct()
    per_page = meta.join(asked, "request_id")
    cond = [per_page[c] == last[c] for c in page_id] + [per_page["cleaned"] == last["query"]]
    matched = per_page.join(last, cond, "left").select(
        *[per_page[c] for c in page_id], "date_obtained", "country_iso_code", "keyword", "cleaned",
        last["query"].alias("_q"), *[last[c] for c in MEASURES],
    )
    found = F.col("_q").isNotNull()
    req_rows = matched.select(
        *page_id, "date_obtained", "country_iso_code",
        F.when(found, F.col("_q")).otherwise(F.col("cleaned")).alias("query"),
        "keyword",
        F.when(found, F.lit(OBTAINED)).otherwise(F.lit(PLAN_NOT_OBTAINED)).alias("status"),
        F.when(found, F.col("avg_searches")).otherwise(F.lit(0).cast("bigint")).alias("avg_searches"),
        F.when(found, F.col("competition")).otherwise(F.lit("")).alias("competition"),
        F.when(found, F.col("competition_index")).alias("competition_index"),
        F.when(found, F.col("low_top_of_page_bid_micros")).otherwise(F.lit(0).cast("bigint")).alias("low_top_of_page_bid_micros"),
        F.when(found, F.col("high_top_of_page_bid_micros")).otherwise(F.lit(0).cast("bigint")).alias("high_top_of_page_bid_micros"),
        F.when(found, F.col("volume_trend")).otherwise(F.array().cast("array<bigint>")).alias("volume_trend"),
        F.when(found, F.col("_years")).otherwise(_empty_ints()).alias("_years"),
        F.when(found, F.col("months")).otherwise(_empty_ints()).alias("months"),
    )
    cleaned_per_page = per_page.select(*page_id, F.col("cleaned").alias("query")).distinct()
    additional = last.join(cleaned_per_page, [*page_id, "query"], "left_anti").join(meta, page_id).select(
        *page_id, "date_obtained", "country_iso_code", "query", F.lit("").alias("keyword"),
        F.lit(ADDITIONAL).alias("status"), *MEASURES,
    )
    return req_rows.unionByName(additional)


def keyword_plan(pages: DataFrame, requests: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """The plan pipeline: (metrics, monthly); ``materialize`` as in :func:`keyword_history`."""
    src = plan_source_rows(pages, requests)
    if materialize:
        src = src.checkpoint()
    key = ["country_iso_code", "query", "keyword"]
    order = [F.col("fetched_at"), F.col("request_id"), F.col("page_no")]
    metrics = _first_per_key(
        src.select(*key, "fetched_at", "request_id", "page_no", "date_obtained", "status", *MEASURES), key, order
    )
    points = _explode_series(src).select(
        *key, F.col("_rd").alias("record_date"), "fetched_at", "request_id", "page_no", "_point",
        "date_obtained", "status", F.col("_pv").alias("volume"),
    )
    monthly = _first_per_key(points, [*key, "record_date"], [*order, F.col("_point")]).select(
        *key, "record_date", "date_obtained", "status", "volume"
    )
    return _finish(metrics, monthly)


def run_keyword_plan(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the plan metrics and monthly tables from one run; return both as read back."""
    checkpoint_dir(spark)
    return _write_pair(spark, "keyword_plan", keyword_plan(_pages(spark, folder), _requests(spark, folder), materialize=True))


def run_keyword_plan_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Plan metrics, with the market before the date."""
    return run_keyword_plan(spark, folder)[0].select("country_iso_code", "date_obtained", *METRIC_COLUMNS[2:])


def run_keyword_plan_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return run_keyword_plan(spark, folder)[1]


# ---------------------------------------------------------------- ideas and forecasts

def keyword_ideas(pages: DataFrame) -> DataFrame:
    """One row per idea phrase with measures, trend coefficient and latest volume (repeats kept)."""
    ideas = K.idea_results(K.parse_keyword_pages(pages, [K.IDEAS]))
    v = F.col("volume_trend")
    return ideas.select(
        "request_id", "date_obtained", "phrase", "avg_searches", "competition", "competition_index",
        "low_top_of_page_bid_micros", "high_top_of_page_bid_micros", "volume_trend",
        V.trend_coefficient(v).alias("volume_trend_coef"), V.latest(v).alias("latest_volume"),
    )


def run_keyword_ideas_report(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_ideas(_pages(spark, folder))


def plan_keyword_texts(ad_rows: DataFrame) -> DataFrame:
    """Plan keyword id to its text, one row per id (the smallest text when rows disagree)."""
    k = F.col("keyword_plan_ad_group_keyword")
    return (
        ad_rows.where((F.col("resource") == "keyword_plan_ad_group_keyword") & k["id"].isNotNull())
        .groupBy(k["id"].alias("keyword_id")).agg(F.min(k["text"]).alias("query"))
    )


def keyword_forecasts(pages: DataFrame, ad_rows: DataFrame) -> DataFrame:
    rows = K.forecast_rows(K.parse_keyword_pages(pages, [K.FORECAST]))
    last_part = F.substring_index(F.col("keyword_resource_name"), "/", -1)
    with_id = rows.withColumn("keyword_id", F.when(last_part.rlike(r"^[0-9]+$"), last_part.try_cast("bigint")))
    return with_id.join(plan_keyword_texts(ad_rows), "keyword_id", "left").select(
        "plan_resource_name", "date_obtained", "keyword_id", "query", "impressions", "clicks", "ctr", "average_cpc", "cost_micros"
    )


def run_keyword_forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_forecasts(_pages(spark, folder), read_table(spark, folder, AD_ROWS))


# ---------------------------------------------------------------- families, demand, forecasts

def variant_families(pages: DataFrame) -> DataFrame:
    """Keywords grouped into families connected through close variants (lower-cased, trimmed)."""
    results = K.history_results(K.parse_keyword_pages(pages, [K.HISTORICAL]))

    def norm(c: Column) -> Column:
        return F.trim(F.lower(c))

    edges = results.select(norm(F.col("query")).alias("src"), F.explode_outer("close_variants").alias("_v")).select(
        "src", norm(F.col("_v")).alias("dst")
    )
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
    nodes = nodes.where(F.col("node").isNotNull() & (F.col("node") != "")).distinct()
    real_edges = edges.where(F.col("src").isNotNull() & (F.col("src") != "") & F.col("dst").isNotNull() & (F.col("dst") != ""))
    labels = connected_components(real_edges, nodes)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("family_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("keyword"), F.col("component").alias("family"), "family_size")


def run_keyword_variant_families(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_dir(spark)
    return variant_families(_pages(spark, folder))


def demand_vs_search(monthly: DataFrame, search_rows: DataFrame) -> DataFrame:
    """Monthly searched volume per single market and keyword, next to the search impressions and clicks earned."""
    demand = (
        monthly.where(~F.col("country_iso_code").contains("-"))
        .groupBy("country_iso_code", "keyword", F.trunc("record_date", "month").alias("month"))
        .agg(F.max("volume").alias("volume"))
    )
    search = search_rows.groupBy(
        "country_iso_code", F.col("query").alias("keyword"), F.trunc("record_date", "month").alias("month")
    ).agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    joined = demand.join(search, ["country_iso_code", "keyword", "month"], "left")
    return joined.select(
        "country_iso_code", "keyword", "month", "volume",
        F.coalesce("impressions", F.lit(0.0)).alias("impressions"),
        F.coalesce("clicks", F.lit(0.0)).alias("clicks"),
        F.when(F.col("volume") != 0, F.coalesce("impressions", F.lit(0.0)) / F.col("volume")).alias("impression_share"),
    )


def run_keyword_demand_vs_search(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_dir(spark)
    _, monthly = keyword_history(_pages(spark, folder), _requests(spark, folder), materialize=True)
    return demand_vs_search(monthly, S.search_rows(read_table(spark, folder, SEARCH_PAGES)))


# Forecast horizon in months after each key's latest month.
FORECAST_HORIZON = 3
SEASONAL = "seasonal_trend"
SEASONAL_NAIVE = "seasonal_naive"
RECENT_MEAN = "recent_mean"


def volume_forecast(monthly: DataFrame, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Search volume forecast for the months after each market and keyword's latest month.

    Per single market and keyword the monthly volumes (greatest per month)
    form a short series bounded by the history length.  For a target month
    the forecast is last year's volume of that month scaled by the
    year-over-year ratio of the latest three months, as far as both years
    have them (``seasonal_trend``);
    without a usable ratio, last year's volume itself (``seasonal_naive``);
    without last year's month, the mean of the latest three months
    (``recent_mean``).
    """
    per_month = (
        monthly.where(~F.col("country_iso_code").contains("-") & F.col("record_date").isNotNull())
        .groupBy("country_iso_code", "keyword", F.trunc("record_date", "month").alias("month"))
        .agg(F.max("volume").alias("volume"))
    )
    series = per_month.groupBy("country_iso_code", "keyword").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "volume"))).alias("_v"),
        F.max("month").alias("_latest"),
        F.count(F.lit(1)).cast("int").alias("history_months"),
    )

    def at(offset: Column | int) -> Column:
        return F.col("_v")[F.add_months(F.col("_latest"), offset)]

    recent = [at(-i) for i in range(3)]
    year_ago = [at(-12 - i) for i in range(3)]
    recent_sum = F.aggregate(F.array(*recent), F.lit(0.0), lambda a, x: a + F.coalesce(x, F.lit(0)).cast("double"))
    recent_n = F.size(F.filter(F.array(*recent), lambda x: x.isNotNull()))
    in_both = [(now.cast("double"), then.cast("double"), now.isNotNull() & then.isNotNull()) for now, then in zip(recent, year_ago)]
    now_sum = sum((F.when(both, now).otherwise(0.0) for now, _, both in in_both), F.lit(0.0))
    year_sum = sum((F.when(both, then).otherwise(0.0) for _, then, both in in_both), F.lit(0.0))
    ratio = F.when(year_sum > 0, now_sum / year_sum)
    steps = series.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    base = F.col("_v")[F.add_months(F.col("_latest"), F.col("horizon") - 12)]
    mean_recent = F.when(recent_n > 0, recent_sum / recent_n)
    forecast = F.when(base.isNotNull() & ratio.isNotNull(), base * ratio).when(base.isNotNull(), base.cast("double")).otherwise(mean_recent)
    method = F.when(base.isNotNull() & ratio.isNotNull(), F.lit(SEASONAL)).when(base.isNotNull(), F.lit(SEASONAL_NAIVE)).otherwise(F.lit(RECENT_MEAN))
    return steps.select(
        "country_iso_code", "keyword",
        F.date_add(F.add_months(F.col("_latest"), F.col("horizon")), 14).alias("forecast_month"),
        F.col("horizon").cast("int").alias("horizon"),
        forecast.alias("forecast_volume"), method.alias("method"), "history_months",
    )


def run_keyword_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_dir(spark)
    _, monthly = keyword_history(_pages(spark, folder), _requests(spark, folder), materialize=True)
    return volume_forecast(monthly)
