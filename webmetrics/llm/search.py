"""Exact top-k inner-product search over a bit-sliced index.

Vectors are turned into integers and dealt into blocks. A block stores, for each component and binary digit, a bitmap
over its vectors. A query adds the bitmaps that its own components weigh, digit by digit, which gives the scores of all
vectors of the block as bitmaps again. The best rows are then picked from the most significant digit downward, and rows
that tie at the boundary are settled by their ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Vectors of an index block and queries that meet it at once, about: a block is what a hash of the id gives it.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 1024
#: Components become whole numbers of 1/1024.
SCALE = 1024


def bit_slices(values: np.ndarray) -> np.ndarray:
    """Bitmaps of unsigned numbers (rows, components) as (components, digits, words), the lowest digit first."""
    rows, components = values.shape
    digits = max(1, int(values.max(initial=0)).bit_length())
    padded = np.zeros((components, -(-rows // 64) * 64), np.uint64)
    padded[:, :rows] = values.T
    slices = [np.packbits((padded >> np.uint64(d) & np.uint64(1)).astype(np.uint8), axis=1) for d in range(digits)]
    return np.stack([s.view(np.uint64) for s in slices], axis=1)


def add(total: list[np.ndarray], number: np.ndarray, digit: int) -> None:
    """Add the sliced ``number``, moved up by ``digit``, to the sliced ``total``."""
    carry = None
    for at in range(digit, digit + len(number)):
        while at >= len(total):
            total.append(np.zeros_like(number[0]))
        a, b = total[at], number[at - digit]
        both, either = a & b, a ^ b
        total[at], carry = (either, both) if carry is None else (either ^ carry, both | either & carry)
    at = digit + len(number)
    while carry.any():
        if at == len(total):
            total.append(np.zeros_like(carry))
        total[at], carry = total[at] ^ carry, total[at] & carry
        at += 1


def count(rows: np.ndarray) -> int:
    return int(np.bitwise_count(rows).sum())


def best_rows(total: list[np.ndarray], among: np.ndarray, k: int) -> np.ndarray:
    """A bitmap of the rows with the ``k`` highest sums and of all that tie with the last of them."""
    sure, open_rows = np.zeros_like(among), among
    for digit in reversed(total):
        high = open_rows & digit
        if count(sure) + count(high) > k:
            open_rows = high
        else:
            sure, open_rows = sure | high, open_rows & ~digit
    return sure | open_rows


class Block:
    """Integer vectors with their ids as a bit-sliced index."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.least = int(vectors.min(initial=0))
        self.up = bit_slices((self.vectors - self.least).astype(np.uint64))
        self.down = ~self.up  # counts down from the largest number of as many digits
        self.all = np.packbits(np.arange(self.up.shape[2] * 64) < len(ids)).view(np.uint64)

    def top(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors other than the query's own, ties going to smaller ids."""
        total = [np.zeros_like(self.all)]
        for i, weight in enumerate(query.tolist()[: len(self.up)]):
            slices = self.up[i] if weight > 0 else self.down[i]  # so every term grows with the score
            for digit in range(abs(weight).bit_length()):
                if abs(weight) >> digit & 1:
                    add(total, slices, digit)
        own = np.zeros(len(self.all) * 64, bool)
        own[: len(self.ids)] = self.ids == own_id
        chosen = best_rows(total, self.all & ~np.packbits(own).view(np.uint64), k)
        rows = np.flatnonzero(np.unpackbits(chosen.view(np.uint8)))
        shared = min(self.vectors.shape[1], len(query))
        scores = self.vectors[rows, :shared] @ query[:shared]
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][order], scores[order]


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), max(map(len, vectors), default=0)), np.int64)
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def search(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` highest integer inner products of every query with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; rows for which ``is_query`` holds are the queries. Components count
    as ``floor(1024 * x)``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties going to the smaller
    id; fewer than ``k`` rows where there are fewer vectors.

    Null ids, and vectors that are null or hold null, infinite or undefined components, take no part. Of rows with one id
    the smallest vector counts. Of vectors of different lengths the shorter one is filled up with zeros. Scores must fit
    in 64 bits. Empty tables give no rows; other columns are not read.

    Blocks are as large whatever the table's size. Each meets all queries in groups, every one a task's work of its own.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = (
        usable.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"), is_query.alias("asks"))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    )
    n_rows, n_queries = usable.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, groups = (max(1, -(-n // size)) for n, size in ((n_rows, BLOCK_ROWS), (n_queries, BLOCK_QUERIES)))
    deal = F.xxhash64("vec_id")
    index = rows.select(
        "vec_id", "vector", F.pmod(deal, F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    )
    queries = rows.where("asks").select(
        "vec_id", "vector", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod(deal, F.lit(groups)).alias("group")
    )

    def top(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(found) and len(asked):
            block = Block(found["vec_id"].to_numpy(), _matrix(found["vector"]))
            for own_id, query in zip(asked["vec_id"], _matrix(asked["vector"])):
                ids, scores = block.top(own_id, query, k)
                parts.append(pd.DataFrame({"query_id": own_id, "vec_id": ids, "score": scores}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    best = (
        index.groupBy(F.col("block").cast("long"), "group")
        .cogroup(queries.groupBy(F.col("block").cast("long"), F.col("group").cast("int")))
        .applyInPandas(top, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_search(spark, folder: str) -> DataFrame:
    """The nearest vectors of every hundredth one."""
    return search(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
