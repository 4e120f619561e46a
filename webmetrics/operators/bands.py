"""Right-closed value bands, such as ranking-position bands of search rows.

``Bucketizer`` and ``width_bucket`` are left-closed, so bands are assigned
with a ``CASE WHEN`` chain instead.  Empty bands are produced by a right join
against the band table, which has one row per band.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default ranking-position band edges of search reports.
POSITION_BAND_EDGES = [0.0, 5.0, 10.0, 20.0, 40.0, 80.0, math.inf]


def band_label(lo: float, hi: float) -> str:
    def fmt(x: float) -> str:
        if math.isinf(x):
            return "inf"
        return str(int(x)) if float(x).is_integer() else str(x)

    return f"({fmt(lo)}, {fmt(hi)}]"


def band_table(spark: SparkSession, edges: Sequence[float]) -> DataFrame:
    """One row per band: ``position`` label, ``lo``, ``hi``, ``_band`` index."""
    rows = [(i, band_label(lo, hi), float(lo), float(hi)) for i, (lo, hi) in enumerate(zip(edges, edges[1:]))]
    schema = T.StructType([
        T.StructField("_band", T.IntegerType(), False),
        T.StructField("position", T.StringType(), False),
        T.StructField("lo", T.DoubleType(), False),
        T.StructField("hi", T.DoubleType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def band_index(value: Column, edges: Sequence[float]) -> Column:
    """Index of the right-closed band ``(lo, hi]`` holding ``value``; null outside all bands."""
    expr = F.lit(None).cast("int")
    for i in reversed(range(len(edges) - 1)):
        lo, hi = edges[i], edges[i + 1]
        cond = value > F.lit(lo)
        if not math.isinf(hi):
            cond = cond & (value <= F.lit(hi))
        expr = F.when(cond, F.lit(i)).otherwise(expr)
    return expr
