"""Toxicity by compression: text is toxic where a dictionary of toxic text shortens it more than an ordinary one.

Both zstandard dictionaries are trained on labelled documents. They share a stretch of ordinary text; the toxic one
adds the words, and beginnings of words, that set toxic documents apart, since most of a toxic document is ordinary.
Short windows of a text are compressed with either. How often and how far their lengths differ makes the score, by a
logistic curve that is fitted, with its threshold, on labelled documents that the dictionaries haven't seen.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from .columns import unused, written

#: Labelled documents of either class to learn from at most, with their whole texts.
TRAINING_DOCS = 3000
#: Words of a window, bytes of ordinary text in both dictionaries, and the score at the threshold.
WINDOW, SHARED_BYTES, THRESHOLD = 4, 40_000, 0.7
#: Ordinary documents that the shared text comes from, a stretch of each.
SHARED_DOCS = 100
#: A word or beginning counts as toxic in this many toxic documents, if that is so many times its ordinary share.
LEAST_DOCS, LEAST_RATIO = 5, 20
#: The compressor finds no match in a text's last bytes, so that these follow every window.
_TAIL = " " + "\0" * 16


def _words(text: str) -> list[str]:
    return re.sub(r"[\W\d_]+", " ", text.lower()).split()


def _stems(text: str) -> set[str]:
    words = set(_words(text))
    return {f" {word[:k]}" for word in words for k in (4, 5, 6, 7, 8, 12) if len(word) >= k} | {
        f" {word} " for word in words if len(word) < 12
    }


def train_dictionaries(known: DataFrame) -> tuple[bytes, bytes]:
    """Contents of the ordinary and of the toxic dictionary, from ``known`` (``doc_id``, ``text``, ``toxic``).

    Tasks read the whole texts. What leaves them are the telling words and a stretch from somewhere in some documents.
    """

    def stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(stem, toxic) for text, toxic in zip(batch["text"], batch["toxic"]) for stem in _stems(text)]
            yield pd.DataFrame(found, columns=["stem", "toxic"])

    documents = {row["toxic"]: row["count"] + 1 for row in known.groupBy("toxic").count().collect()}
    counted = known.mapInPandas(stems, "stem string, toxic int").groupBy("stem").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary")
    )
    ratio = (F.col("toxic") + 0.5) / documents[1] / ((F.col("ordinary") + 0.5) / documents[0])
    telling = counted.where(F.col("toxic") >= LEAST_DOCS).withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_RATIO)
    in_order = sorted(telling.collect(), key=lambda row: (np.log(row["ratio"]) * np.log(row["toxic"]), row["stem"]))

    each = 2 * SHARED_BYTES // max(1, min(documents[0] - 1, SHARED_DOCS))
    place = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - each, F.lit(0)) + 1)
    some = known.where("toxic = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SHARED_DOCS)
    stretches = [row[0] for row in some.select(F.substring("text", (place + 1).cast("int"), F.lit(each))).collect()]
    shared = " ".join(" ".join(_words(text)) for text in stretches).encode()[:SHARED_BYTES]
    return shared, shared + "".join(row["stem"] for row in in_order).encode() + b" "


def window_gains(dictionaries: tuple[bytes, bytes]) -> Callable[[str], np.ndarray]:
    """A function that gives the bytes by which the toxic dictionary shortens each window of a text."""
    import zstandard

    def compressor(content: bytes) -> zstandard.ZstdCompressor:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=3)
        return zstandard.ZstdCompressor(
            level=3, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False
        )

    ordinary, toxic = (compressor(content or b"\0" * 8).compress for content in dictionaries)

    def gains(text: str) -> np.ndarray:
        words = _words(text)
        windows = ((" " + " ".join(words[i : i + WINDOW]) + _TAIL).encode() for i in range(0, len(words), WINDOW))
        return np.fromiter((len(ordinary(w)) - len(toxic(w)) for w in windows), np.int32)

    return gains


def features(gains: np.ndarray) -> list[float]:
    if not len(gains):
        return [0.0] * 9
    top = np.sort(gains)[::-1][:3]
    shares = [(gains >= k).mean() for k in (2, 4, 6)]
    return [top[0], min(top[0], 4), top.mean(), gains.mean(), *shares, (gains < 0).mean(), np.log(len(gains))]


def fit_curve(rows: np.ndarray, toxic: np.ndarray, ordinary_weight: float) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic curve that gives ``THRESHOLD`` where the F score is best.

    Each ordinary row stands for ``ordinary_weight`` of them, and precision counts twice as much as recall.
    """
    mean, spread = rows.mean(0), rows.std(0)
    spread[spread < 1e-6] = np.inf  # a constant tells nothing
    x = np.column_stack([(rows - mean) / spread, np.ones(len(rows))])
    weights = np.zeros(x.shape[1])
    for _ in range(50):  # Newton's method, slightly regularised
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x / len(x) + 0.01 * np.eye(x.shape[1])
        weights -= np.linalg.solve(curvature, x.T @ (p - toxic) / len(x) + 0.01 * weights)
    at = x @ weights
    order = np.argsort(-at, kind="stable")
    hits, false = np.cumsum(toxic[order]), ordinary_weight * np.cumsum(1 - toxic[order])
    best = int(np.argmax(1.25 * hits / (hits + false + 0.25 * toxic.sum())))
    cut = at[order[best : best + 2]].mean()
    slopes = weights[:-1] / spread
    return slopes, float(weights[-1] - mean @ slopes - cut + np.log(THRESHOLD / (1 - THRESHOLD)))


def _training_rows(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, float]:
    """A bounded sample of labelled documents, chosen by a hash of their ids, and how many an ordinary one stands for.

    ``held`` marks two fifths of them, which the dictionaries don't see.
    """
    order = F.xxhash64("doc_id")
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    n = {row["toxic"]: row["count"] for row in known.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    weight = max(1, n.get(0, 0) / TRAINING_DOCS) / max(1, n.get(1, 0) / TRAINING_DOCS)
    sides = [known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(TRAINING_DOCS) for k in (0, 1)]
    chosen = F.broadcast(sides[0].union(sides[1]))  # at most twice TRAINING_DOCS rows of two numbers
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id")
    return written(rows.withColumn("held", F.pmod(F.xxhash64(F.lit(0), "doc_id"), F.lit(5)) < 2), "labelled_documents"), weight


def _curve(held: DataFrame, dictionaries: tuple[bytes, bytes], weight: float) -> tuple[np.ndarray, float]:
    """The score's curve, fitted to labelled documents whose features tasks work out."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gains = window_gains(dictionaries)
        for batch in batches:
            yield pd.DataFrame({"features": [features(gains(text)) for text in batch["text"]], "toxic": batch["toxic"]})

    rows = held.mapInPandas(describe, "features array<double>, toxic int").toPandas().sort_values(["toxic", "features"], key=lambda c: c.map(str))
    return fit_curve(np.array(rows["features"].to_list()), rows["toxic"].to_numpy(float), weight)


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``), having learned from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Returns a row per document: the columns ``keep`` and last ``score`` (underscores are put in front if that is
    taken) from 0 to 1; from ``THRESHOLD`` on it counts as toxic. Whole texts are scored, and nothing but texts. A
    null text counts as empty. Texts without a word score 0. Labels without a value or document are left out; of
    repeated ones the highest counts. Without labelled documents of both classes nothing can be learned and all scores
    are 0. Repeated documents are scored each.
    """
    kept = [F.col(f"`{column}`") for column in keep]
    name = unused(docs.select(kept), "score")
    known, weight = _training_rows(docs, labels)
    classes = known.groupBy("held", "toxic").count().count()
    if classes < 4:  # both classes, to learn from and to calibrate with
        return docs.select(*kept, F.lit(0.0).alias(name))
    dictionaries = train_dictionaries(known.where("not held"))
    slopes, offset = _curve(known.where("held"), dictionaries, weight)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        gains = window_gains(dictionaries)
        for batch in batches:
            found = [gains(text or "") for text in batch]
            at = np.array([features(own) for own in found]).reshape(-1, len(slopes)) @ slopes + offset
            said = np.array([len(own) > 0 for own in found], bool)
            yield pd.Series(np.where(said, 1 / (1 + np.exp(-np.clip(at, -30, 30))), 0.0))

    return docs.select(*kept, score("text").alias(name))


def run_score_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels, by a checksum of the id, is held out for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scored = score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
