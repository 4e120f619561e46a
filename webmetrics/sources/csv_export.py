"""Reports exported as CSV files, ``.../<TYPE>_results/<folder>/<file>.csv``.

``TYPE`` is ``GA`` (analytics), ``GSC`` (search), ``GSCQ`` (search by query only) or ``URL`` (inspections).  Files come
as text, one row a file, and each has its own columns.  A quoted field may hold line breaks, so a file can't be cut at
its lines; regular expressions find the records and then their fields, inside Spark's own expressions.  All files give
rows of one shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webmetrics.functions import dates
from webmetrics.functions.text import snake_case
from webmetrics.sources.tables import CSV_EXPORTS, read_table

SEARCH_TYPES = ["GSC", "GSCQ"]

# A record goes up to a line feed outside quotes.  A doubled quote ends one quoted part and begins the next.
_RECORD = r'(?:"[^"]*+"|[^"\n]++)*+(?:\n|$)'
# A field, with the comma before it.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

# Columns whose names differ between exports.
_SHARED_NAMES = {"date": "record_date", "country": "country_iso_code", "page": "landing_page_full"}
TEXT_COLUMNS = [
    "country_iso_code", "device", "landing_page_full", "landing_page", "query", "source", "medium", "product_name",
    "url_full", "response", "coverage_state",
]
METRIC_COLUMNS = [
    "clicks", "impressions", "ctr", "position", "item_revenue", "item_quantity", "sessions", "transactions", "users",
    "conversion_rate",
]
EXPORT_COLUMNS = [
    "response_type", "site_id", "path", "exported_at", "row_no", "record_date", *TEXT_COLUMNS, *METRIC_COLUMNS, "others",
]


def type_of_path(path: Column) -> Column:
    """Export type from a file path: its third-last part without the ``_results`` suffix; null if it has none."""
    return F.nullif(F.regexp_extract(path, r"([^/]+)_results/[^/]+/[^/]+$", 1), F.lit(""))


def csv_records(content: Column) -> Column:
    """The records of a CSV text without the line feeds that end them."""
    found = F.filter(F.regexp_extract_all(content, F.lit(_RECORD), F.lit(0)), lambda record: record != "")
    return F.transform(found, lambda record: F.regexp_replace(record, r"\n\z", ""))


def csv_fields(record: Column) -> Column:
    """The fields of a CSV record: quotes removed, null where nothing stands between the commas."""

    def value(field: Column) -> Column:
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), inner).when(field != "", field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1)), value)


def _shared_name(header: Column) -> Column:
    name = snake_case(header)
    renamed = name
    for given, shared in _SHARED_NAMES.items():
        renamed = F.when(name == given, F.lit(shared)).otherwise(renamed)
    return renamed


def scan_csv_exports(exports: DataFrame) -> DataFrame:
    """Every row of every export (``path``, ``site_id``, ``exported_at``, ``content``), tagged with the type in its path.

    Dates and metrics are typed; text that isn't one is null.  Countries of search exports become upper case and their
    devices lower case.  ``others`` holds the columns that no other export type has a place for.  Missing fields are
    null, also where a record is too short; a file with only a header gives no rows.
    """
    records = exports.select(
        type_of_path(F.col("path")).alias("response_type"), "site_id", "path", "exported_at",
        csv_records(F.col("content")).alias("_records"),
    )
    header = F.filter(F.transform(csv_fields(F.get("_records", F.lit(0))), _shared_name), lambda name: name.isNotNull())
    rows = records.select(
        "*", header.alias("_names"), F.posexplode(F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0)))).alias("row_no", "_record")
    ).withColumn("_fields", csv_fields(F.col("_record")))

    def field(name: str) -> Column:
        return F.get("_fields", F.array_position("_names", F.lit(name)) - 1)

    known = F.array(*(F.lit(name) for name in ("record_date", *TEXT_COLUMNS, *METRIC_COLUMNS)))
    entries = F.transform("_names", lambda name, i: F.struct(name.alias("key"), F.get("_fields", i).alias("value")))
    others = F.map_from_entries(F.filter(entries, lambda entry: ~F.array_contains(known, entry["key"])))
    is_search = F.col("response_type").isin(SEARCH_TYPES)
    by_type = {"country_iso_code": F.upper, "device": F.lower}
    return rows.select(
        "response_type", "site_id", "path", "exported_at", F.col("row_no").cast("int").alias("row_no"),
        dates.parse_iso_date(field("record_date")).alias("record_date"),
        *(
            (F.when(is_search, by_type[name](field(name))).otherwise(field(name)) if name in by_type else field(name)).alias(name)
            for name in TEXT_COLUMNS
        ),
        *(field(name).try_cast("double").alias(name) for name in METRIC_COLUMNS),
        others.alias("others"),
    )


def read_export_files(spark: SparkSession, root: str) -> DataFrame:
    """The CSV files under ``root`` in the form that :func:`scan_csv_exports` takes; ``site_id`` is null."""
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(root, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("path"), F.lit(None).cast("string").alias("site_id"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("exported_at"), F.col("value").alias("content"),
    )


def run_scan_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    return scan_csv_exports(read_table(spark, folder, CSV_EXPORTS))
