"""Remove passages of three lines or more that were seen before, all in Spark's own expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from .columns import row_key, unused

#: Lines of a window.
WINDOW = 3


def _hashed(value) -> Column:
    """128 bits as two independent hashes, so that equal ones mean equal lines at any corpus size."""
    return F.struct(F.xxhash64(F.lit(1), value).alias("a"), F.xxhash64(F.lit(2), value).alias("b"))


def _windows(docs: DataFrame) -> DataFrame:
    """A row per window of lines that aren't blank: its hash, its document, and its first and last line."""
    lines = F.transform(F.split("text", "\n", -1), lambda line, i: F.struct(i.alias("at"), line.alias("line")))
    full = F.filter(lines, lambda x: x["line"].rlike(r"\S"))
    hashes = F.transform(full, lambda x: F.struct(x["at"], _hashed(x["line"]).alias("hash")))
    hashed = docs.select("doc", hashes.alias("l"))
    n = F.greatest(F.size("l") - (WINDOW - 1), F.lit(0))
    side_by_side = F.arrays_zip(*(F.slice("l", i + 1, n).alias(f"l{i}") for i in range(WINDOW)))
    window = F.explode(side_by_side)
    return hashed.select("doc", window.alias("w")).select(
        "doc",
        _hashed(F.struct(*(F.col(f"w.l{i}.hash").alias(f"h{i}") for i in range(WINDOW)))).alias("hash"),
        F.col("w.l0.at").alias("first"),
        F.col(f"w.l{WINDOW - 1}.at").alias("last"),
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove from ``docs`` (``doc_id``, ``text``) what repeats as a window of three consecutive lines.

    The first occurrence stays: that in the smallest ``doc_id``, and there the earliest. Every later one goes, and so
    overlapping windows take a longer passage out as a whole. An occurrence that overlaps the first one in its own
    document is part of it and stays. Blank lines don't count as lines of a window; those inside a removed window go.

    Returns all columns of ``docs``, with ``text`` shortened, plus ``removed_lines``, how many lines went
    (underscores are put in front of the name if it is taken). Null texts stay null; texts with fewer than three lines
    stay as they are. Rows that repeat with the same ``doc_id`` and text count as one document. A null ``doc_id`` comes
    before all others.
    """
    removed, gone, key = (unused(docs, name) for name in ("removed_lines", "gone", "doc_key"))
    own = docs.select(row_key("doc_id", "text").alias("doc"), "text")
    windows = _windows(own)
    place = F.struct("doc", F.col("first"), F.col("last"))
    repeated = (
        windows.groupBy("hash").agg(F.min(place).alias("kept"), F.max(place).alias("latest")).where("kept != latest")
    )
    later = windows.join(repeated.select("hash", "kept"), "hash").where(
        (F.col("doc") != F.col("kept.doc")) | (F.col("first") > F.col("kept.last"))
    )
    in_order = Window.partitionBy("doc").orderBy("first", "last")
    before = F.coalesce(F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    runs = later.withColumn("before", before).select(
        "doc",
        "first",
        F.greatest(F.col("first") - F.col("before") - 1, F.lit(0)).alias("stay"),
        (F.col("last") - F.greatest("before", F.col("first") - 1)).alias("go"),
    )
    marks = F.flatten(
        F.transform(
            F.array_sort(F.collect_list(F.struct("first", "stay", "go"))),
            lambda x: F.concat(F.array_repeat(F.lit(False), x["stay"]), F.array_repeat(F.lit(True), x["go"])),
        )
    )
    covered = runs.groupBy("doc").agg(marks.alias(gone), F.sum("go").alias(removed)).withColumnRenamed("doc", key)
    joined = docs.withColumn(key, row_key("doc_id", "text")).join(covered, key, "left")
    kept = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.coalesce(F.get(gone, i), F.lit(False)))
    text = F.when(F.col(removed).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(
        *(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns),
        F.coalesce(removed, F.lit(0)).alias(removed),
    )


def run_drop_repeated_lines(spark, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
