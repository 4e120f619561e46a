"""Jobs over raw analytics hits (``traffic_hits``).

Hits land with analytics names and no normalisation; a hit may land twice as
an exact copy, so every job first keeps one row per ``hit_id`` over only the
columns it needs.  Reports then group on normalised dimensions with native
expressions, so each job is one scan, one dedupe exchange and one aggregate
exchange with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webmetrics.functions import dates, hits as H, labels, urls
from webmetrics.functions.geo import alpha2_to_alpha3_table, iso3_or_unknown
from webmetrics.functions.sketches import approx_distinct
from webmetrics.functions.text import clean_product_name as clean_name
from webmetrics.operators.dedupe import distinct_copies
from webmetrics.operators.joins import null_safe_join
from webmetrics.operators.ranking import dense_row_id, top_k_per_group
from webmetrics.sources.tables import COUNTRY_CODES, TRAFFIC_HITS, read_table
from webmetrics.storage import checkpoint_dir, session_conf, work_dir

REPORT_START = dt.date(2023, 1, 1)
REPORT_END = dt.date(2024, 12, 31)


def _hits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRAFFIC_HITS)


def landing_page(c: Column) -> Column:
    """Analytics landing page: path cut before ``?``, scheme and host removed."""
    return urls.url_path(c)


def with_country_iso3(df: DataFrame, country_codes: DataFrame, code_col: str, out_col: str = "country_iso_code") -> DataFrame:
    """Add the alpha-3 code of an exact alpha-2 match, ``ZZZ`` when unknown.

    Spark broadcasts the country list once it has measured that it is small.
    """
    lookup = alpha2_to_alpha3_table(country_codes)
    return (
        df.join(lookup, df[code_col] == lookup["alpha_2"], "left")
        .withColumn(out_col, iso3_or_unknown(F.col("alpha_3")))
        .drop("alpha_2", "alpha_3")
    )


# ---------------------------------------------------------------- report

def traffic_report(
    hits: DataFrame,
    country_codes: DataFrame,
    start: dt.date = REPORT_START,
    end: dt.date = REPORT_END,
) -> DataFrame:
    """Revenue, quantity, sessions and users by day, landing page, channel and country."""
    record_date = dates.date_of_minute(F.col("dateHourMinute"))
    dhm = F.col("dateHourMinute")
    # Twelve-digit yyyyMMddHHmm text sorts like time, so the range is a plain text comparison.
    in_range = dhm.rlike(dates.DATE_HOUR_MINUTE_PATTERN) & dhm.between(
        start.strftime("%Y%m%d") + "0000", end.strftime("%Y%m%d") + "2359"
    )
    base = distinct_copies(
        hits.where(in_range),
        [
            "hit_id", "site_id",
            record_date.alias("record_date"),
            landing_page(F.col("landingPagePlusQueryString")).alias("landing_page"),
            H.source_of(F.col("sessionSourceMedium")).alias("source"),
            H.medium_of(F.col("sessionSourceMedium")).alias("medium"),
            "countryId", "clientId", "itemRevenue", "itemQuantity", "sessions", "transactions",
        ],
    ).where(F.col("record_date").isNotNull())
    keyed = with_country_iso3(base, country_codes, "countryId")
    return keyed.groupBy("site_id", "record_date", "landing_page", "source", "medium", "country_iso_code").agg(
        F.sum(H.zero_if_null(F.col("itemRevenue"))).alias("item_revenue"),
        F.sum(H.zero_if_null(F.col("itemQuantity"))).alias("item_quantity"),
        F.sum(H.zero_if_null(F.col("sessions"))).alias("sessions"),
        F.sum(H.zero_if_null(F.col("transactions"))).alias("transactions"),
        F.count_distinct(F.col("clientId")).alias("users"),
    )


TRAFFIC_REPORT_COLUMNS = [
    "site_id", "record_date", "landing_page", "source", "medium", "country_iso_code",
    "item_revenue", "item_quantity", "sessions", "transactions", "users",
]


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], sort_cols: Sequence[str] = ()) -> DataFrame:
    """Write Parquet partitioned by ``partition_cols`` and return it as read back, with the types that ``df`` has.

    The rebalance hint shuffles rows by the partition values and lets adaptive
    execution split a hot value (one busy day or site) over several writers.
    Coalescing is off for the write, so there is one writer per shuffle
    partition even when the output is small and many folders are written in
    parallel rather than by a single task.

    Every combination of partition values is a folder with a file of its own,
    so a column whose values grow in number with the data belongs in
    ``sort_cols``: files are sorted by these, and readers skip what a filter
    on them rules out by the files' statistics.
    """
    with session_conf(df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = df.hint("rebalance", *partition_cols)
        if sort_cols:
            rows = rows.sortWithinPartitions(*partition_cols, *sort_cols)
        rows.write.mode("overwrite").partitionBy(*partition_cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the traffic report partitioned by ``record_date`` and return it."""
    checkpoint_dir(spark)
    report = traffic_report(_hits(spark, folder), read_table(spark, folder, COUNTRY_CODES))
    path = work_dir(spark, "traffic_report")
    return write_partitioned(report, path, ["record_date"]).select(*TRAFFIC_REPORT_COLUMNS)


# ---------------------------------------------------------------- flags

def _channel(c: Column) -> list[Column]:
    return [H.source_of(c).alias("source"), H.medium_of(c).alias("medium")]


def traffic_flags(hits: DataFrame) -> DataFrame:
    """One row per hit with source, medium and the five boolean hit flags."""
    base = distinct_copies(
        hits,
        ["hit_id", *_channel(F.col("sessionSourceMedium")), "userType", "shoppingStage", "searchUsed", "itemQuantity"],
    )
    return base.select(
        "hit_id", "source", "medium",
        H.is_google_organic(F.col("source"), F.col("medium")).alias("is_google_organic"),
        H.is_new_user(F.col("userType")).alias("is_new_user"),
        H.is_shopping_stage_all(F.col("shoppingStage")).alias("shopping_stage_all"),
        H.has_site_search(F.col("searchUsed")).alias("has_site_search"),
        H.has_item(F.col("itemQuantity")).alias("has_item"),
    )


def run_traffic_flags(spark: SparkSession, folder: str) -> DataFrame:
    return traffic_flags(_hits(spark, folder))


def daily_flag_counts(hits: DataFrame) -> DataFrame:
    """Per site and day: hits and the number of hits carrying each flag (flags as 0/1)."""
    src = H.source_of(F.col("sessionSourceMedium"))
    med = H.medium_of(F.col("sessionSourceMedium"))
    base = distinct_copies(
        hits.where(F.col("dateHourMinute").rlike(dates.DATE_HOUR_MINUTE_PATTERN)),
        [
            "hit_id", "site_id",
            dates.date_of_minute(F.col("dateHourMinute")).alias("record_date"),
            H.flag_to_int(H.is_google_organic(src, med)).alias("g"),
            H.flag_to_int(H.is_new_user(F.col("userType"))).alias("n"),
            H.flag_to_int(H.is_shopping_stage_all(F.col("shoppingStage"))).alias("s"),
            H.flag_to_int(H.has_site_search(F.col("searchUsed"))).alias("ss"),
            H.flag_to_int(H.has_item(F.col("itemQuantity"))).alias("i"),
        ],
    ).where(F.col("record_date").isNotNull())
    return base.groupBy("site_id", "record_date").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum("g").cast("bigint").alias("google_organic"),
        F.sum("n").cast("bigint").alias("new_users"),
        F.sum("s").cast("bigint").alias("shopping_stage_all"),
        F.sum("ss").cast("bigint").alias("site_search"),
        F.sum("i").cast("bigint").alias("with_item"),
    )


def run_flags_to_int(spark: SparkSession, folder: str) -> DataFrame:
    return daily_flag_counts(_hits(spark, folder))


# ---------------------------------------------------------------- fills and filters

HIT_TEXT_COLUMNS = {
    "site_id": "site_id",
    "dateHourMinute": "date_hour_minute",
    "landingPagePlusQueryString": "landing_page_plus_query_string",
    "sessionSourceMedium": "session_source_medium",
    "countryId": "country_id",
    "deviceCategory": "device_category",
    "userType": "user_type",
    "productName": "product_name",
    "clientId": "client_id",
}
HIT_NUMERIC_COLUMNS = {
    "sessions": "sessions",
    "transactions": "transactions",
    "goal1Completions": "goal1_completions",
    "itemQuantity": "item_quantity",
    "itemRevenue": "item_revenue",
}


def fill_zeros(hits: DataFrame) -> DataFrame:
    """Hits with snake-case names and null numeric measures as 0; text nulls kept."""
    base = distinct_copies(hits, ["hit_id", *HIT_TEXT_COLUMNS, *HIT_NUMERIC_COLUMNS])
    return base.select(
        "hit_id",
        *[F.col(src).alias(dst) for src, dst in HIT_TEXT_COLUMNS.items()],
        *[F.col(src).alias(dst) for src, dst in HIT_NUMERIC_COLUMNS.items()],
    ).na.fill(0.0, subset=list(HIT_NUMERIC_COLUMNS.values()))


def run_fill_zeros(spark: SparkSession, folder: str) -> DataFrame:
    return fill_zeros(_hits(spark, folder))


def filter_google_organic(hits: DataFrame) -> DataFrame:
    """Hits from Google organic search (exact, case-sensitive); channel columns dropped."""
    src = H.source_of(F.col("sessionSourceMedium"))
    med = H.medium_of(F.col("sessionSourceMedium"))
    return distinct_copies(
        hits.where(H.is_google_organic(src, med)),
        [
            "hit_id", "site_id",
            F.col("dateHourMinute").alias("date_hour_minute"),
            F.col("landingPagePlusQueryString").alias("landing_page_plus_query_string"),
            "sessions",
            F.col("itemRevenue").alias("item_revenue"),
        ],
    )


def run_filter_google_organic(spark: SparkSession, folder: str) -> DataFrame:
    return filter_google_organic(_hits(spark, folder))


# A filter clause: {"operator": "OR" | "AND", "filters": [filter, ...]}.
# A dimension filter: {"dimension": name, "operator": op, "expressions": [...],
#   "not": bool, "caseSensitive": bool} with op one of EXACT, PARTIAL,
#   BEGINS_WITH, ENDS_WITH, REGEXP, IN_LIST.
# A metric filter: {"metric": name, "operator": op, "comparisonValue": x,
#   "not": bool} with op one of EQUAL, LESS_THAN, GREATER_THAN, IS_MISSING.

def _dimension_test(col: Column, f: Mapping) -> Column:
    op = f.get("operator", "EXACT").upper()
    exprs = list(f.get("expressions", []))
    case = f.get("caseSensitive", True)
    c = col if case else F.lower(col)
    vals = exprs if case else [e.lower() for e in exprs]
    if op in ("EXACT", "IN_LIST"):
        test = c.isin(vals)
    elif op == "PARTIAL":
        test = F.lit(False)
        for v in vals:
            test = test | F.contains(c, F.lit(v))
    elif op == "BEGINS_WITH":
        test = F.lit(False)
        for v in vals:
            test = test | c.startswith(v)
    elif op == "ENDS_WITH":
        test = F.lit(False)
        for v in vals:
            test = test | c.endswith(v)
    elif op == "REGEXP":
        flag = "" if case else "(?i)"
        test = F.lit(False)
        for v in exprs:
            test = test | col.rlike(flag + v)
    else:
        raise ValueError(f"unknown dimension filter operator {op!r}")
    test = F.coalesce(test, F.lit(False))
    return ~test if f.get("not") else test


def _metric_test(col: Column, f: Mapping) -> Column:
    op = f.get("operator", "EQUAL").upper()
    if op == "IS_MISSING":
        test = col.isNull()
    else:
        value = F.lit(float(f["comparisonValue"]))
        test = {"EQUAL": col == value, "LESS_THAN": col < value, "GREATER_THAN": col > value}[op]
        test = F.coalesce(test, F.lit(False))
    return ~test if f.get("not") else test


def clause_condition(clauses: Sequence[Mapping], columns: Mapping[str, Column], kind: str) -> Column | None:
    """AND of clauses of one kind (``dimension`` or ``metric``); each clause ORs or ANDs its filters.

    A clause's first filter decides its kind; empty or malformed clauses are skipped.
    """
    cond = None
    for clause in clauses:
        filters = [f for f in clause.get("filters", []) if isinstance(f, Mapping)]
        if not filters or kind not in filters[0]:
            continue
        tests = [
            (_dimension_test if kind == "dimension" else _metric_test)(columns[f[kind]], f)
            for f in filters if kind in f
        ]
        joined = tests[0]
        for t in tests[1:]:
            joined = (joined & t) if clause.get("operator", "OR").upper() == "AND" else (joined | t)
        cond = joined if cond is None else cond & joined
    return cond


# The report's clauses: mobile or tablet hits (exact, case-sensitive), then groups with revenue.
DEVICE_CLAUSE = {"operator": "OR", "filters": [
    {"dimension": "deviceCategory", "operator": "EXACT", "expressions": ["mobile"], "caseSensitive": True},
    {"dimension": "deviceCategory", "operator": "EXACT", "expressions": ["tablet"], "caseSensitive": True},
]}
REVENUE_CLAUSE = {"operator": "OR", "filters": [
    {"metric": "item_revenue", "operator": "GREATER_THAN", "comparisonValue": 0},
]}


def filtered_device_report(
    hits: DataFrame,
    dimension_clauses: Sequence[Mapping] = (DEVICE_CLAUSE,),
    metric_clauses: Sequence[Mapping] = (REVENUE_CLAUSE,),
) -> DataFrame:
    """Sessions and revenue by site and device; dimension clauses filter hits, metric clauses groups."""
    dim_cond = clause_condition(dimension_clauses, {c: F.col(c) for c in hits.columns}, "dimension")
    src = hits if dim_cond is None else hits.where(dim_cond)
    base = distinct_copies(src, ["hit_id", "site_id", F.col("deviceCategory").alias("device"), "sessions", "itemRevenue"])
    grouped = base.groupBy("site_id", "device").agg(
        F.sum(H.zero_if_null(F.col("sessions"))).alias("sessions"),
        F.sum(H.zero_if_null(F.col("itemRevenue"))).alias("item_revenue"),
    )
    met_cond = clause_condition(metric_clauses, {c: F.col(c) for c in grouped.columns}, "metric")
    return grouped if met_cond is None else grouped.where(met_cond)


def run_filter_clauses(spark: SparkSession, folder: str) -> DataFrame:
    return filtered_device_report(_hits(spark, folder))


# ---------------------------------------------------------------- per-value rules

def _distinct_values(hits: DataFrame, col: str, keep_null: bool) -> DataFrame:
    src = hits.select(F.col(col).alias("value"))
    if not keep_null:
        src = src.where(F.col("value").isNotNull())
    return src.distinct()


def product_names(hits: DataFrame) -> DataFrame:
    """Distinct cleaned product names (non-null)."""
    return (
        hits.where(F.col("productName").isNotNull())
        .select(clean_name(F.col("productName")).alias("product_name"))
        .distinct()
    )


def brand_labels(hits: DataFrame, rules: labels.Rules = labels.PRODUCT_BRAND_RULES) -> DataFrame:
    names = product_names(hits)
    return names.select(
        "product_name",
        labels.first_word(F.col("product_name")).alias("first_word"),
        labels.first_matching_label(F.col("product_name"), rules).alias("brand"),
    )


def run_label_brand(spark: SparkSession, folder: str) -> DataFrame:
    return brand_labels(_hits(spark, folder))


def category_labels(hits: DataFrame, rules: Mapping[str, Mapping[str, str]] = labels.PRODUCT_CATEGORY_RULES) -> DataFrame:
    names = product_names(hits)
    cat_rules, sub_rules = labels.separate_category_rules(rules)
    pn = F.col("product_name")
    return names.select(
        "product_name",
        labels.category_and_subcategory(pn, rules).alias("_c"),
        labels.first_matching_label(pn, cat_rules).alias("separate_category"),
        labels.first_matching_label(pn, sub_rules).alias("separate_subcategory"),
    ).select(
        "product_name",
        F.col("_c.category").alias("category"),
        F.col("_c.subcategory").alias("subcategory"),
        "separate_category",
        "separate_subcategory",
    )


def run_label_category(spark: SparkSession, folder: str) -> DataFrame:
    return category_labels(_hits(spark, folder))


def clean_product_names(hits: DataFrame) -> DataFrame:
    vals = _distinct_values(hits, "productName", keep_null=False)
    return vals.select(F.col("value").alias("product_name"), clean_name(F.col("value")).alias("product_name_clean"))


def run_clean_product_name(spark: SparkSession, folder: str) -> DataFrame:
    return clean_product_names(_hits(spark, folder))


def landing_page_split(hits: DataFrame) -> DataFrame:
    """Analytics rule: strip scheme and host first, then split page and parameter."""
    vals = _distinct_values(hits, "landingPagePlusQueryString", keep_null=False)
    full = urls.strip_host(F.col("value"))
    return vals.select(
        "value",
        full.alias("landing_page_full"),
        urls.cut_query(full).alias("landing_page"),
        urls.url_parameter(full).alias("landing_page_parameter"),
    )


def run_landing_page_split(spark: SparkSession, folder: str) -> DataFrame:
    return landing_page_split(_hits(spark, folder))


def path_sections(hits: DataFrame) -> DataFrame:
    split = landing_page_split(hits).select("landing_page").distinct()
    lp = F.col("landing_page")
    return split.where(lp.isNotNull()).select(
        "landing_page", urls.path_section(lp, 1).alias("lp_sub1"), urls.path_section(lp, 2).alias("lp_sub2")
    )


def run_path_sections(spark: SparkSession, folder: str) -> DataFrame:
    return path_sections(_hits(spark, folder))


def source_medium_split(hits: DataFrame) -> DataFrame:
    vals = _distinct_values(hits, "sessionSourceMedium", keep_null=True)
    return vals.select("value", *_channel(F.col("value")))


def run_source_medium_split(spark: SparkSession, folder: str) -> DataFrame:
    return source_medium_split(_hits(spark, folder))


def date_hour_minute_values(hits: DataFrame) -> DataFrame:
    vals = _distinct_values(hits, "dateHourMinute", keep_null=False)
    out = vals.select(
        "value",
        dates.parse_date_hour_minute_date(F.col("value")).alias("record_date"),
        dates.time_of_day(F.col("value")).alias("record_time"),
    )
    return out.where(F.col("record_date").isNotNull())


def run_parse_date_hour(spark: SparkSession, folder: str) -> DataFrame:
    return date_hour_minute_values(_hits(spark, folder))


def country_iso3_values(hits: DataFrame, country_codes: DataFrame) -> DataFrame:
    vals = _distinct_values(hits, "countryId", keep_null=True)
    return with_country_iso3(vals, country_codes, "value").select("value", "country_iso_code")


def run_country_iso3(spark: SparkSession, folder: str) -> DataFrame:
    return country_iso3_values(_hits(spark, folder), read_table(spark, folder, COUNTRY_CODES))


# ---------------------------------------------------------------- ordering

def numbered_hits(spark: SparkSession, hits: DataFrame) -> DataFrame:
    """Distinct hits numbered densely from zero in ``hit_id`` order."""
    base = distinct_copies(hits, ["hit_id", "site_id"])
    return dense_row_id(spark, base, "hit_id")


def run_row_id(spark: SparkSession, folder: str) -> DataFrame:
    return numbered_hits(spark, _hits(spark, folder))


def top_landing_pages_by_revenue(hits: DataFrame, k: int = 10) -> DataFrame:
    """The k landing pages with the highest item revenue per site."""
    base = distinct_copies(hits, ["hit_id", "site_id", landing_page(F.col("landingPagePlusQueryString")).alias("landing_page"), "itemRevenue"])
    per_page = base.groupBy("site_id", "landing_page").agg(F.sum(H.zero_if_null(F.col("itemRevenue"))).alias("item_revenue"))
    ranked = top_k_per_group(
        per_page, ["site_id"], [F.col("item_revenue").desc(), F.col("landing_page").asc_nulls_last()], k, ["landing_page"]
    )
    return ranked.select("site_id", F.col("rank").cast("int").alias("rank"), "landing_page", "item_revenue")


def run_top_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return top_landing_pages_by_revenue(_hits(spark, folder))


# ---------------------------------------------------------------- quality and mix reports

def late_hit_share(hits: DataFrame) -> DataFrame:
    """Per site and month: hits landed more than a day after they happened."""
    base = distinct_copies(
        hits.where(F.col("dateHourMinute").rlike(dates.DATE_HOUR_MINUTE_PATTERN)),
        ["hit_id", "site_id", dates.date_hour_minute_time(F.col("dateHourMinute")).alias("hit_time"), "loaded_at"],
    ).where(F.col("hit_time").isNotNull())
    delay_s = F.timestamp_diff("MICROSECOND", F.col("hit_time"), F.col("loaded_at"))
    with_delay = base.select(
        "site_id",
        F.trunc(F.col("hit_time").cast("date"), "month").alias("month"),
        (delay_s / F.lit(3_600_000_000.0)).alias("delay_h"),
    )
    return with_delay.groupBy("site_id", "month").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("delay_h") > 24.0).alias("late_hits"),
        F.max("delay_h").alias("max_delay_hours"),
    ).select("site_id", "month", "hits", "late_hits", (F.col("late_hits") / F.col("hits")).alias("late_share"), "max_delay_hours")


def run_late_hit_share(spark: SparkSession, folder: str) -> DataFrame:
    return late_hit_share(_hits(spark, folder))


def sessions_by_page(hits: DataFrame) -> DataFrame:
    """Sessions per site, landing page and landing-page parameter (nulls as 0)."""
    raw = F.col("landingPagePlusQueryString")
    base = distinct_copies(
        hits, ["hit_id", "site_id", urls.cut_query(raw).alias("landing_page"), urls.url_parameter(raw).alias("landing_page_parameter"), "sessions"]
    )
    return base.groupBy("site_id", "landing_page", "landing_page_parameter").agg(
        F.sum(H.zero_if_null(F.col("sessions"))).alias("sessions")
    )


def new_vs_returning_sessions(hits: DataFrame) -> DataFrame:
    """Outer join of new-visitor and returning-visitor session reports on matching (null-safe) keys."""
    keys = ["site_id", "landing_page", "landing_page_parameter"]
    new = sessions_by_page(hits.where(F.col("userType") == H.NEW_VISITOR))
    ret = sessions_by_page(hits.where(F.col("userType") == "Returning Visitor"))
    return null_safe_join(new, ret, keys).select(*keys, "sessions_x", "sessions_y")


def run_join_on_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return new_vs_returning_sessions(_hits(spark, folder))


def revenue_by_brand_month(hits: DataFrame, rules: labels.Rules = labels.PRODUCT_BRAND_RULES) -> DataFrame:
    """Item revenue, quantity and hits per site, month and product brand."""
    # The cleaned name is its own column so each rule tests it without cleaning the text again.
    named = hits.where(F.col("dateHourMinute").rlike(dates.DATE_HOUR_MINUTE_PATTERN)).withColumn(
        "_product", clean_name(F.col("productName"))
    )
    base = distinct_copies(
        named,
        [
            "hit_id", "site_id",
            dates.date_of_minute(F.col("dateHourMinute")).alias("day"),
            labels.first_matching_label(F.col("_product"), rules).alias("brand"),
            "itemRevenue", "itemQuantity",
        ],
    ).where(F.col("day").isNotNull())
    return base.groupBy("site_id", F.trunc("day", "month").alias("month"), "brand").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum(H.zero_if_null(F.col("itemRevenue"))).alias("item_revenue"),
        F.sum(H.zero_if_null(F.col("itemQuantity"))).alias("item_quantity"),
    )


def run_revenue_by_brand_month(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_brand_month(_hits(spark, folder))


def new_vs_returning_by_channel(hits: DataFrame) -> DataFrame:
    base = distinct_copies(
        hits,
        ["hit_id", "site_id", *_channel(F.col("sessionSourceMedium")), H.is_new_user(F.col("userType")).alias("is_new_user"),
         "sessions", "transactions", "clientId"],
    )
    return base.groupBy("site_id", "source", "medium", "is_new_user").agg(
        F.sum(H.zero_if_null(F.col("sessions"))).alias("sessions"),
        F.sum(H.zero_if_null(F.col("transactions"))).alias("transactions"),
        F.count_distinct("clientId").alias("users"),
    )


def run_new_vs_returning_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return new_vs_returning_by_channel(_hits(spark, folder))


def approx_users_by_landing_page(hits: DataFrame) -> DataFrame:
    """Hits (exact) and approximate distinct visitors per site and landing page."""
    base = distinct_copies(hits, ["hit_id", "site_id", landing_page(F.col("landingPagePlusQueryString")).alias("landing_page"), "clientId"])
    return base.groupBy("site_id", "landing_page").agg(
        F.count(F.lit(1)).alias("hits"),
        approx_distinct("clientId").alias("users_approx"),
    )


def run_approx_users_by_landing_page(spark: SparkSession, folder: str) -> DataFrame:
    return approx_users_by_landing_page(_hits(spark, folder))


# ---------------------------------------------------------------- generic report over hits

def _hit_dimension_columns() -> dict[str, list[Column]]:
    """Report dimensions by analytics name, as normalised output columns (country handled by a join)."""
    ssm = F.col("sessionSourceMedium")
    return {
        "date": [dates.date_of_minute(F.col("dateHourMinute")).alias("record_date")],
        "dateHour": [
            dates.parse_date_hour_minute_date(F.col("dateHourMinute")).alias("record_date"),
            F.concat(F.substring("dateHourMinute", 9, 2), F.lit(":00:00")).alias("record_time"),
        ],
        "month": [F.trunc(dates.date_of_minute(F.col("dateHourMinute")), "month").alias("month")],
        "landingPagePath": [landing_page(F.col("landingPagePlusQueryString")).alias("landing_page")],
        "landingPagePlusQueryString": [landing_page(F.col("landingPagePlusQueryString")).alias("landing_page")],
        "sessionSourceMedium": _channel(ssm),
        "sourceMedium": _channel(ssm),
        "deviceCategory": [F.col("deviceCategory").alias("device")],
        "userType": [F.col("userType").alias("user_type")],
        "shoppingStage": [F.col("shoppingStage").alias("shopping_stage")],
        "searchUsed": [F.col("searchUsed").alias("search_used")],
        "productName": [clean_name(F.col("productName")).alias("product_name")],
        "site": [F.col("site_id")],
    }


# Report metrics by analytics name: output name and how it aggregates over distinct hits.
HIT_METRICS: dict[str, tuple[str, str]] = {
    "itemRevenue": ("item_revenue", "sum:itemRevenue"),
    "itemQuantity": ("item_quantity", "sum:itemQuantity"),
    "itemPurchaseQuantity": ("item_quantity", "sum:itemQuantity"),
    "sessions": ("sessions", "sum:sessions"),
    "transactions": ("transactions", "sum:transactions"),
    "goal1Completions": ("goal1_completions", "sum:goal1Completions"),
    "users": ("users", "distinct:clientId"),
    "hits": ("hits", "count"),
    "transactionsPerSession": ("conversion_rate", "ratio:transactions:sessions"),
}


def _flatten(names) -> list[str]:
    out: list[str] = []
    for n in names:
        if isinstance(n, (list, tuple)):
            out.extend(_flatten(n))
        else:
            out.append(n[3:] if n.startswith("ga:") else n)
    return out


def analytics_report(
    hits: DataFrame,
    country_codes: DataFrame,
    dimensions,
    metrics,
    start: dt.date = REPORT_START,
    end: dt.date = REPORT_END,
    dimension_clauses: Sequence[Mapping] = (),
    metric_clauses: Sequence[Mapping] = (),
    add_flags: bool = False,
    order_by_metric: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Metrics by dimensions over distinct hits in ``[start, end]``.

    Names follow the analytics API (``ga:`` optional, metric lists may nest).
    Dimension clauses filter hits before grouping and metric clauses filter
    groups after it.  Ratios are recomputed from summed parts.  ``dateHour``
    leaves out hits without a valid time.  With ``add_flags`` the channel, user
    type, shopping stage, site search and item quantity each add their boolean
    flag (see :mod:`webmetrics.functions.hits`).  With ``order_by_metric`` rows are ordered
    by it, descending, then by the dimensions; ``limit`` keeps the top rows.
    """
    if end < start:
        raise ValueError("end date before start date")
    dims, mets = _flatten(dimensions), _flatten(metrics)
    registry = _hit_dimension_columns()
    unknown = [d for d in dims if d not in registry and d != "countryId"] + [m for m in mets if m not in HIT_METRICS]
    if unknown:
        raise ValueError(f"unknown report fields: {unknown}")
    day = dates.date_of_minute(F.col("dateHourMinute"))
    src = hits.where(F.col("dateHourMinute").rlike(dates.DATE_HOUR_MINUTE_PATTERN) & day.between(F.lit(start), F.lit(end)))
    if "dateHour" in dims:
        src = src.where(dates.parse_date_hour_minute_date(F.col("dateHourMinute")).isNotNull())
    dim_cond = clause_condition(dimension_clauses, {c: F.col(c) for c in hits.columns}, "dimension")
    if dim_cond is not None:
        src = src.where(dim_cond)
    dim_cols = [c for d in dims if d != "countryId" for c in registry[d]]
    raw_measures = sorted({spec.split(":")[i] for _, spec in HIT_METRICS.values() for i in range(1, len(spec.split(":")))
                           if any(HIT_METRICS[m][1] == spec for m in mets)})
    base = distinct_copies(src, ["hit_id", *dim_cols, *(["countryId"] if "countryId" in dims else []), *raw_measures])
    if "countryId" in dims:
        base = with_country_iso3(base, country_codes, "countryId").drop("countryId")
    keys = [c for c in base.columns if c not in ("hit_id", *raw_measures)]
    aggs, outputs = {}, []
    for m in mets:
        name, spec = HIT_METRICS[m]
        kind, *args = spec.split(":")
        if kind == "sum":
            aggs[name] = F.sum(F.coalesce(F.col(args[0]), F.lit(0.0))).alias(name)
            outputs.append(F.col(name))
        elif kind == "distinct":
            aggs[name] = F.count_distinct(args[0]).alias(name)
            outputs.append(F.col(name))
        elif kind == "count":
            aggs[name] = F.count(F.lit(1)).alias(name)
            outputs.append(F.col(name))
        else:
            num, den = f"_{args[0]}", f"_{args[1]}"
            aggs[num] = F.sum(F.coalesce(F.col(args[0]), F.lit(0.0))).alias(num)
            aggs[den] = F.sum(F.coalesce(F.col(args[1]), F.lit(0.0))).alias(den)
            outputs.append(F.when(F.col(den) != 0, F.col(num) / F.col(den)).alias(name))
    grouped = base.groupBy(*keys).agg(*aggs.values()).select(*keys, *outputs)
    met_cond = clause_condition(metric_clauses, {c: F.col(c) for c in grouped.columns}, "metric")
    if met_cond is not None:
        grouped = grouped.where(met_cond)
    if add_flags:
        flags = {
            "source": ("is_google_organic", lambda: H.is_google_organic(F.col("source"), F.col("medium"))),
            "user_type": ("is_new_user", lambda: H.is_new_user(F.col("user_type"))),
            "shopping_stage": ("shopping_stage_all", lambda: H.is_shopping_stage_all(F.col("shopping_stage"))),
            "search_used": ("has_site_search", lambda: H.has_site_search(F.col("search_used"))),
            "item_quantity": ("has_item", lambda: H.has_item(F.col("item_quantity"))),
        }
        grouped = grouped.withColumns({name: test() for c, (name, test) in flags.items() if c in grouped.columns})
    if order_by_metric is not None:
        name = HIT_METRICS[order_by_metric[3:] if order_by_metric.startswith("ga:") else order_by_metric][0]
        grouped = grouped.orderBy(F.col(name).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys])
        if limit is not None:
            grouped = grouped.limit(limit)
    return grouped


def run_analytics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sessions, transactions, revenue, visitors and conversion rate by device and channel, with flags."""
    return analytics_report(
        _hits(spark, folder), read_table(spark, folder, COUNTRY_CODES),
        ["ga:month", "deviceCategory", "sessionSourceMedium"],
        ["sessions", ["transactions", "itemRevenue"], "users", "transactionsPerSession"],
        add_flags=True,
    )


HOURLY_REPORT_COLUMNS = [
    "site_id", "record_date", "record_time", "source", "medium", "is_google_organic", "user_type", "is_new_user",
    "shopping_stage", "shopping_stage_all", "search_used", "has_site_search", "item_revenue", "item_quantity", "has_item",
    "sessions", "transactions", "users",
]


def run_hourly_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report by hour, channel, visitor type, shopping stage and site search, and return it."""
    checkpoint_dir(spark)
    report = analytics_report(
        _hits(spark, folder), read_table(spark, folder, COUNTRY_CODES),
        ["site", "dateHour", "sessionSourceMedium", "userType", "shoppingStage", "searchUsed"],
        ["itemRevenue", "itemQuantity", "sessions", "transactions", "users"],
        add_flags=True,
    )
    path = work_dir(spark, "hourly_traffic_report")
    return write_partitioned(report, path, ["record_date"]).select(*HOURLY_REPORT_COLUMNS)
