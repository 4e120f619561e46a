"""Tables that jobs keep from run to run: later runs, in sessions of their own, take in new files only."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from webmetrics.operators.upsert import append_delta, current_deltas, fold_deltas, read_deltas
from webmetrics.plans import inspection, search
from webmetrics.storage import glob_paths
from webmetrics.streaming import hits as stream_hits
from webmetrics.streaming import search as stream_search

JOBS = {
    "upsert_search_daily": ("search_pages", search.run_upsert_search_daily),
    "upsert_url_index_status": ("inspection_pages", inspection.run_upsert_url_index_status),
    "stream_search_ingest": ("search_pages", stream_search.run_stream_search_ingest),
    "stream_traffic_hits_dedupe": ("traffic_hits", stream_hits.run_stream_traffic_hits_dedupe),
    "stream_hourly_traffic": ("traffic_hits", stream_hits.run_stream_hourly_traffic),
}


def _written_rows(tables) -> int:
    """Rows of all data files written under ``tables``, but for the streams' own logs and state."""
    files = [os.path.join(at, f) for at, _, names in os.walk(tables) for f in names if f.endswith(".parquet")]
    return sum(pq.read_metadata(f).num_rows for f in files if "checkpoint" not in f)


def test_many_deltas_are_folded_into_one(spark, tmp_path):
    table, schema = str(tmp_path / "table"), "key int, value int"
    struct = spark.createDataFrame([], schema).schema

    def highest(df):
        return df.groupBy("key").agg({"value": "max"}).toDF("key", "value")

    for batch in range(4):
        append_delta(spark.createDataFrame([(1, batch), (batch, 0)], schema), table, batch)
    os.makedirs(f"{table}/delta=unfinished")
    fold_deltas(spark, table, struct, highest, most=5)
    assert len(current_deltas(spark, table)) == 5
    fold_deltas(spark, table, struct, highest, most=4)
    assert len(current_deltas(spark, table)) == 2 and len(glob_paths(spark, f"{table}/delta=*")) == 6
    assert sorted(read_deltas(spark, table, struct).collect()) == [(0, 0), (1, 3), (2, 0), (3, 0)]
    append_delta(spark.createDataFrame([(2, 9)], schema), table)
    fold_deltas(spark, table, struct, highest, most=2)
    assert sorted(read_deltas(spark, table, struct).collect()) == [(0, 0), (1, 3), (2, 9), (3, 0)]
