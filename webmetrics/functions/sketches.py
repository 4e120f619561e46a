"""Approximate distinct counts with mergeable sketches.

A Theta sketch with ``2**lg_nominal`` nominal entries counts exactly until a
group has that many distinct values and estimates beyond it with a relative
standard error of about ``1 / sqrt(2**lg_nominal)`` (0.8% at the default 14),
so small groups are exact and large ones stay well inside a few percent.
The sketch is built map-side and merged after the shuffle, and sketches can
be kept and unioned later (for example daily sketches into months).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LG_NOMINAL = 14


def approx_distinct(col: Column | str, lg_nominal: int = DEFAULT_LG_NOMINAL) -> Column:
    """Approximate number of distinct non-null values (an aggregate expression).

    A sketch skips empty text, so every value gets a character more.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(c.cast("string"), F.lit(".")), lg_nominal))).cast("bigint")
