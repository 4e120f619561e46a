"""How far the vocabulary of each source differs from that of every other source and of its whole language.

The comparison is a cube of sources by sources by terms. Sources and terms are dealt into blocks, and each task owns
one cell: a block of sources, another (or the same) and a block of terms. It gets the shares of just these, compares
all its pairs of sources both ways, and returns one number a pair. Adding those up along the terms gives the result.
Cells of a single block of sources also compare these with their language and return the terms that stand out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .columns import written

#: A term is a run of letters, which are all characters beyond ASCII too. Of the letters, only A-Z are lower-cased, and
#: spaces stand for all else. UTF-8 has bytes from 0x80 on for what lies beyond ASCII, so this works on plain bytes.
SPACED = bytes(c | 32 if chr(c) in ascii_uppercase else c if chr(c) in ascii_lowercase or c >= 0x80 else 32 for c in range(256))
#: Bytes of a text that are split at a time.
PART = 1 << 20

#: Documents of a language that a term must occur in.
LEAST_DOCUMENTS = 3
#: What the shares of a vocabulary add up to, about.
SHARES = 1_000_000_000
#: Terms of a group that are reported.
TOP_TERMS = 200

#: Sources and terms of a cell's blocks, on average.
BLOCK_SOURCES, BLOCK_TERMS = 16, 16_384
#: Counts that a task gathers before it hands them on.
HELD_COUNTS = 800_000

TALLY = "lang string, source string, term binary, n long, documents long"


def count_terms(text: bytes) -> Counter[bytes]:
    """The terms of a text, with how often each occurs."""
    spaced, start, terms = text.translate(SPACED), 0, Counter()
    while start < len(spaced):
        end = spaced.find(b" ", start + PART)
        end = len(spaced) if end < 0 else end
        terms.update(spaced[start:end].split())
        start = end
    return terms


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group, added up as far as memory allows."""
    names = ["lang", "source", "term", "n", "documents"]
    types = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def handed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in counts.items():
            n = len(occurrences)
            columns = ([lang] * n, [source] * n, occurrences.keys(), occurrences.values(), documents.values())
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)
        counts.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
            terms = count_terms(text.as_py())
            occurrences, documents = counts[lang, source]
            held -= len(occurrences)
            occurrences.update(terms)
            documents.update(terms.keys())
            held += len(occurrences)
            if held > HELD_COUNTS:
                yield from handed_on()
                held = 0
    yield from handed_on()


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The term's share of a vocabulary, with one occurrence added to each of its terms.

    The quotient comes in steps of three digits, which keeps whole numbers exact up to 9e15 occurrences.
    """
    share, rest, all_terms = F.lit(1).cast("long"), (n + 1).cast("long"), total + terms
    for digits in (SHARES // 10**3, SHARES // 10**6, 1):
        rest = rest * 1000
        share += F.call_function("div", rest, all_terms) * digits
        rest = rest % all_terms
    return share


def _compare(cell: pd.DataFrame, top_terms: int) -> pd.DataFrame:
    """Partial divergences of all pairs of sources that meet in a cell, and the cell's telling terms of each source.

    A row without a term stands for each source and has its share of a term that it lacks. Terms that both sources
    lack all add the same, so the first block of terms adds that for the whole vocabulary, and each term that one of
    them has adds its difference from it.
    """
    lacking = cell["term"].isna()
    sources, having = cell[lacking].sort_values("source"), cell[~lacking]
    own, blocks, none = (sources[c].to_numpy() for c in ("source", "source_block", "share"))
    at, (term, terms) = np.searchsorted(own, having["source"]), pd.factorize(having["term"])
    shares = np.repeat(none[:, None], len(terms), axis=1)
    shares[at, term] = having["share"]
    low, high = cell["low"].iloc[0], cell["high"].iloc[0]
    vocabulary = sources["terms"].iloc[0] if cell["term_block"].iloc[0] == 0 else 0
    found = []
    for i, p in enumerate(shares):
        others = np.flatnonzero((blocks == (high if blocks[i] == low else low)) & (np.arange(len(own)) != i))
        same = (none[i] - none[others]) ** 2 // none[others]
        partial = ((p - shares[others]) ** 2 // shares[others]).sum(axis=1) + (vocabulary - len(p)) * same
        found.append(pd.DataFrame({"source": own[i], "part": "pair", "item": own[others], "value": partial}))
    if low == high:
        above = having[having["share"] > having["lang_share"]]
        value = (above["share"] - above["lang_share"]) ** 2 // above["lang_share"]
        telling = pd.DataFrame({"source": above["source"], "part": "term", "item": above["term"], "value": value})
        telling = telling[value.groupby(above["source"]).rank(method="min", ascending=False) <= top_terms]
        in_order = telling.sort_values(["source", "value", "item"], ascending=[True, False, True])
        found.append(in_order.groupby("source").head(top_terms))
    return pd.concat(found).assign(lang=cell["lang"].iloc[0])[["lang", "source", "part", "item", "value"]]


def _cells(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The shares that each cell of the cube needs."""
    of_slice = ["lang", "source", "terms", "source_block", "source_blocks", "term", "share", "lang_share"]
    lacked = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)
    each_block = F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1))
    lacking = groups.withColumns(
        {"term": F.lit(None).cast("string"), "share": lacked, "lang_share": lacked, "term_block": each_block}
    )
    having = kept.withColumn("term_block", F.pmod(F.xxhash64("term"), "term_blocks"))
    slices = lacking.select(*of_slice, "term_block").union(having.select(*of_slice, "term_block"))
    other = F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1))
    return slices.withColumn("other", other).withColumns(
        {"low": F.least("source_block", "other"), "high": F.greatest("source_block", "other")}
    )


def source_divergence(
    docs: DataFrame,
    *,
    least_documents: int = LEAST_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    block_sources: int = BLOCK_SOURCES,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Compare the vocabularies of all (``lang``, ``source``) groups of ``docs`` (``text``, ``lang``, ``source``).

    The vocabulary of a language is its terms that occur in at least ``least_documents`` of its documents. Each group
    has a share of every term, in billionths. The divergence of two shares is ``(p - q)² / q``, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, which counts from 1 by falling ``value``
    in each group and part (ties: smaller ``item``). Part ``pair`` has the divergence from every other source of the
    language over the whole vocabulary, part ``term`` the ``top_terms`` terms that the group uses most above its
    language.

    A null text, language or source is an empty one. A group without terms is compared too; a language without a
    vocabulary gives pairs of value 0. Each row is a document, also if it repeats. An empty table gives no rows. Other
    columns are not read. All sums are whole numbers, so the result doesn't depend on the order of rows.
    """
    read = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # Tasks have added up their own counts, so these go straight to where a term of a language is judged.
    tallies = read.withColumn("text", F.col("text").cast("binary")).mapInArrow(_tally, TALLY)
    tallies = tallies.withColumn("term", F.col("term").cast("string")).repartition("lang", "term")
    of_term = Window.partitionBy(F.xxhash64("lang", "term"), "lang", "term")
    by_source = tallies.groupBy("lang", "source", "term")
    counts = by_source.agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")).withColumns(
        {
            "lang_n": F.sum("n").over(of_term),
            "lang_documents": F.sum("documents").over(of_term),
            "is_first": F.col("source") == F.min("source").over(of_term),
        }
    )
    found = counts.where(F.col("lang_documents") >= least_documents).drop("documents", "lang_documents")
    found = written(found, "term_counts")

    totals = found.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("is_first").alias("first_terms"))
    of_lang = Window.partitionBy("lang")
    groups = (
        read.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .fillna(0, ["total", "first_terms"])
        .withColumns(
            {
                "terms": F.sum("first_terms").over(of_lang),
                "lang_total": F.sum("total").over(of_lang),
                "source_blocks": F.greatest(F.ceil(F.count("*").over(of_lang) / block_sources), F.lit(1)),
            }
        )
        .withColumns(
            {
                "term_blocks": F.greatest(F.ceil(F.col("terms") / block_terms), F.lit(1)),
                "source_block": F.pmod(F.xxhash64("source"), "source_blocks"),
            }
        )
    )
    groups = written(groups, "term_groups")
    kept = found.join(groups, ["lang", "source"]).withColumns(
        {
            "share": _share(F.col("n"), F.col("total"), F.col("terms")),
            "lang_share": _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")),
        }
    )
    compared = _cells(kept, groups).groupBy("lang", "low", "high", "term_block").applyInPandas(
        lambda cell: _compare(cell, top_terms), "lang string, source string, part string, item string, value long"
    )
    values = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = values.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def run_source_divergence(spark, folder: str) -> DataFrame:
    """All sources of ``documents`` compared with each other and with their language."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
