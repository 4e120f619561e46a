"""CSV exports against Python's own CSV reader, whole rows, quoted commas, quotes and line breaks included."""

from __future__ import annotations

import csv
import datetime as dt
import io
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from webmetrics.sources.csv_export import METRIC_COLUMNS, csv_fields, csv_records, read_export_files, scan_csv_exports
from webmetrics.sources.tables import read_table

# Made up for the test.
ROWS = [
    ["date", "country", "device", "page", "query", "clicks", "fooBar"],
    ["2024-02-01", "gbr", "MOBILE", "https://a.example/?q=1,2", 'say "hi",\nor not', "3", " x "],
    ["2024-13-01", "", "", "", "back\\slash", "many", '"'],
    ["", "", "", "", "", "", ""],
    ["2024-02-02", "fra", "Tablet", "", "\n\n", "1e2", "é\r"],
]


def _text(rows) -> str:
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator="\n").writerows(rows)
    return out.getvalue()


def _exports(spark, contents, folder="GSC_results"):
    rows = [(f"exports/a.example/{folder}/2024-02/f{i}.csv", "s", dt.datetime(2024, 2, 3), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "path string, site_id string, exported_at timestamp_ntz, content string")


def test_fields_are_those_of_a_csv_reader(spark, small_dir):
    landed = read_table(spark, small_dir, "csv_exports").select("path", "site_id", "exported_at", "content")
    long_field = [["a", "b"], ["x" * 100_000, 'q"' * 500]]
    exports = _exports(spark, [_text(ROWS), _text(long_field), "", None, "a,b\n", "a\n\n1\n"]).union(landed)
    parsed = exports.select("content", F.transform(csv_records(F.col("content")), csv_fields).alias("records")).collect()
    for content, records in parsed:
        expected = list(csv.reader(io.StringIO(content or "", newline="")))
        assert [[value or "" for value in record] for record in records or []] == [row or [""] for row in expected]


def test_rows_have_types_and_shared_names(spark):
    got = scan_csv_exports(_exports(spark, [_text(ROWS), "date,clicks\n", None])).orderBy("row_no").collect()
    first, second, third, fourth = got
    assert (first.record_date, first.country_iso_code, first.device) == (dt.date(2024, 2, 1), "GBR", "mobile")
    assert (first.query, first.clicks, first.others) == ('say "hi",\nor not', 3.0, {"foo_bar": " x "})
    assert (first.response_type, first.site_id, first.landing_page_full) == ("GSC", "s", "https://a.example/?q=1,2")
    assert (second.record_date, second.clicks, second.query) == (None, None, "back\\slash")
    assert third.query is None and fourth.clicks == 100.0 and fourth.sessions is None


def test_metrics_add_up_as_in_the_files(spark, small_dir):
    exports = read_table(spark, small_dir, "csv_exports")
    sums = dict.fromkeys(METRIC_COLUMNS, 0.0)
    n, named = 0, {"".join(c.split("_")): c for c in METRIC_COLUMNS}
    for (content,) in exports.select("content").collect():
        for row in csv.DictReader(io.StringIO(content, newline="")):
            n += 1
            for header, value in row.items():
                if value and (column := named.get(header.replace("_", "").lower())):
                    sums[column] += float(value)
    got = scan_csv_exports(exports).agg(F.count("*"), *(F.coalesce(F.sum(c), F.lit(0.0)) for c in METRIC_COLUMNS)).first()
    assert got[0] == n and all(abs(a - b) < 1e-6 * max(1, abs(b)) for a, b in zip(got[1:], sums.values()))


def test_files_on_disk_are_read_alike(spark):
    root = Path(tempfile.mkdtemp(prefix="run-exports-"))
    (root / "a.example/GSC_results/2024-02").mkdir(parents=True)
    (root / "a.example/GSC_results/2024-02/f.csv").write_text(_text(ROWS), newline="")
    columns = ["response_type", "row_no", "record_date", "query", "clicks"]
    from_files = scan_csv_exports(read_export_files(spark, str(root))).select(columns).collect()
    assert sorted(map(str, from_files)) == sorted(map(str, scan_csv_exports(_exports(spark, [_text(ROWS)])).select(columns).collect()))
