"""Deduplication of landed rows.

Landed data repeats: a hit can land twice, a response page can land twice, a
report can be fetched again.  Two operators cover these cases:

- :func:`distinct_copies` when repeated rows are exact copies of each other;
- :func:`latest_by` when one row per key must win by an ordering.

Both are hash aggregations with map-side partial aggregation, so a hot key
(one site holding a large share of rows) is reduced inside every map task
before the shuffle and never gathers its raw rows in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_copies(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """One row per distinct projected row.

    Use it when rows equal in their id are copies: projecting first keeps the
    shuffle narrow, and grouping on all projected columns keeps a hash
    aggregate (no string aggregation buffers, no sort).
    """
    return df.select(*columns).distinct()


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    values: Sequence[str | Column],
) -> DataFrame:
    """For each key, the values of the row that is greatest by ``order``.

    ``order`` columns are compared lexicographically, then ``values`` break
    remaining ties, so the result is deterministic.  Returns ``keys`` followed
    by the value columns (named as in ``values``).
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    value_cols = [F.col(c) if isinstance(c, str) else c for c in values]
    order_names = [f"_o{i}" for i in range(len(order_cols))]
    packed = F.struct(
        *[c.alias(n) for c, n in zip(order_cols, order_names)],
        *value_cols,
    )
    value_names = [df.select(c).columns[0] for c in value_cols]
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_w"))
        .select(*keys, *[F.col("_w")[n].alias(n) for n in value_names])
    )


def earliest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], *of_all: Column) -> DataFrame:
    """For each key, the whole row that is smallest by ``order``, then the aggregates ``of_all`` rows of the key.

    ``order`` is compared lexicographically (pass ``c.isNull()`` before ``c``
    to put nulls last), then the remaining columns break ties, so the winner
    is deterministic.  A min over one packed struct is reduced inside every
    map task, so the copies of one hot key never meet in a single task.
    """
    rest = [c for c in df.columns if c not in keys]
    order_names = [f"_o{i}" for i in range(len(order))]
    packed = F.struct(*[c.alias(n) for c, n in zip(order, order_names)], *[F.col(c) for c in rest])
    found = df.groupBy(*keys).agg(F.min(packed).alias("_w"), *of_all)
    return found.select(
        *[F.col(c) if c in keys else F.col("_w")[c].alias(c) for c in df.columns],
        *[c for c in found.columns if c not in (*keys, "_w")],
    )
