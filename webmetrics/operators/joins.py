"""Joins whose keys may be null.

Report dimensions such as a landing-page parameter are often null, and two
reports must still line up on them.  :func:`null_safe_join` joins on
``<=>`` so null keys match each other; Spark plans this as an ordinary
equi-join (sort-merge or hash) on the null-safe keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "full_outer",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join on ``keys`` where null equals null; clashing non-key columns get suffixes.

    Output: the keys (coalesced from both sides), then the left's other
    columns, then the right's.
    """
    clash = (set(left.columns) & set(right.columns)) - set(keys)

    def rename(df: DataFrame, suffix: str, tag: str) -> DataFrame:
        return df.select(
            *[F.col(k).alias(f"{tag}{k}") for k in keys],
            *[F.col(c).alias(c + suffix if c in clash else c) for c in df.columns if c not in keys],
        )

    lt = rename(left, suffixes[0], "_l_")
    rt = rename(right, suffixes[1], "_r_")
    cond = [lt[f"_l_{k}"].eqNullSafe(rt[f"_r_{k}"]) for k in keys]
    joined = lt.join(rt, on=cond, how=how)
    others = [c for c in joined.columns if not (c.startswith("_l_") or c.startswith("_r_"))]
    return joined.select(
        *[F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}")).alias(k) for k in keys],
        *others,
    )
