"""Find benchmark questions in documents, verbatim or with other numbers, names and units in them.

Texts become templates: numbers, names and units turn into typed placeholders, all else into lower-case words. Windows
of template tokens are hashed and joined, and the values behind the placeholders must then map one to one between the
question and the document, as they do when somebody exchanges them. Windows with few words, such as sums, and questions
too short for a window say little as templates; these must agree word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_64_intdigest

#: Template tokens of a window, and how many of them must be words for values to differ.
WINDOW, LEAST_WORDS = 8, 5
#: Tokens below which a question is found as a sentence of its own only.
SENTENCE = 5
#: The share of an item's tokens that must be found in a document, in the same order.
LEAST_SHARE = 0.5
#: Bits of the filter that leaves out windows of no item. Its size is fixed; a fuller one only lets more windows pass.
FILTER_BITS = 24

#: Units of measure and currency that a placeholder stands for after a number.
UNITS = frozenset(
    """mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres
    kilometer kilometers mg g kg t lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l litre
    litres liter liters gallon gallons s sec second seconds min minute minutes h hr hour hours day days week weeks month
    months year years mph kmh dollar dollars euro euros cent cents percent degree degrees usd eur gbp""".split()
)

#: Scripts without spaces between words (Thai to Khmer, Japanese, Chinese), in which each character is a token.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
_STOPS = ".!?:\n。！？："
_NUMERAL = r"\d+(?:[.,:/]\d+)*"
_ANY_TOKEN = re.compile(rf"[^\W\d_{_UNSPACED}]+|{_NUMERAL}|[{_STOPS}{_UNSPACED}]")
#: The same for texts in Latin-1, whose letters can be listed, which is several times as fast.
_LATIN_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalnum() and not c.isdecimal())
_LATIN_TOKEN = re.compile(rf"[{_LATIN_LETTERS}]+|[0-9]+(?:[.,:/][0-9]+)*|[.!?:\n]")
_WORD, _CAPITALISED, _NUMBER, _UNIT, _STOP = range(5)
_PLACEHOLDERS = {_CAPITALISED: 0x9E3779B97F4A7C15, _NUMBER: 0xC2B2AE3D27D4EB4F, _UNIT: 0x165667B19E3779F9}
_STEP, _MIX = np.uint64(0x100000001B3), np.uint64(0xFF51AFD7ED558CCD)


def _tokens(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return _ANY_TOKEN.findall(text)
    return _LATIN_TOKEN.findall(text)


class _Codes(dict):
    """A 61-bit hash of each token's lower case, above three bits for its kind."""

    def __missing__(self, token: str) -> int:
        word = token.lower()
        kind = (
            _STOP if token in _STOPS else _NUMBER if token[0].isdigit() else _UNIT if word in UNITS
            else _CAPITALISED if token[0].isupper() and token[1:].islower() else _WORD
        )
        code = xxh3_64_intdigest(word.encode()) & ~7 | kind
        if len(self) > 500_000:
            self.clear()
        if len(token) <= 40:
            self[token] = code
        return code


def template(text: str, codes: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A text's template tokens, the values behind them, whether each is a placeholder, and whether it begins a sentence.

    Every capitalised word is a name, also where it only begins a sentence, and names in a row are one. So a template
    stays the same when names get longer or move to the start. A unit is one only after a number.
    """
    values = np.fromiter(map(codes.__getitem__, _tokens(text)), np.uint64)
    kinds = (values & np.uint64(7)).astype(np.int8)
    before = np.concatenate([[_STOP], kinds[:-1]])[: len(kinds)]
    slot = (kinds == _NUMBER) | (kinds == _CAPITALISED) | (kinds == _UNIT) & (before == _NUMBER)
    values = values & ~np.uint64(7)
    tokens = values.copy()
    for kind, placeholder in _PLACEHOLDERS.items():
        tokens[slot & (kinds == kind)] = placeholder
    firsts = np.flatnonzero((kinds != _STOP) & ((kinds != _CAPITALISED) | (before != _CAPITALISED)))
    if len(firsts):  # sums up the values of names in a row; a stop after a token adds nothing
        values = np.add.reduceat(np.where(kinds == _STOP, np.uint64(0), values), firsts)
    return tokens[firsts], values[: len(firsts)], slot[firsts], before[firsts] == _STOP


def windows(tokens: np.ndarray, values: np.ndarray, slots: np.ndarray, length: int = WINDOW) -> np.ndarray:
    """A hash for the window from each token on: of its template if that is a full one with enough words, else of its values."""
    n = max(0, len(tokens) - length + 1)
    both, hashes = np.stack([tokens, values]), np.zeros((2, n), np.uint64)
    for i in range(length):
        hashes = (hashes ^ both[:, i : i + n]) * _STEP
        hashes ^= hashes >> np.uint64(29)
    words = np.concatenate([[0], np.cumsum(~slots)])
    says_enough = (words[length : length + n] - words[:n] >= LEAST_WORDS) & (length == WINDOW)
    chosen = np.where(says_enough, hashes[0], hashes[1] + np.uint64(length)) * _MIX
    return chosen ^ chosen >> np.uint64(32)


def _template_windows(table: DataFrame, id_column: str, bits: np.ndarray | None = None, short: tuple[int, ...] = ()) -> DataFrame:
    """A row per window: hash, id, place, the values behind its tokens and which are slots.

    Without ``bits``, a text too short for a window is one as a whole. With them, only windows in ``bits`` are returned,
    those of the ``short`` lengths too.
    """

    def chosen(text: str, codes: dict[str, int]) -> Iterator[tuple]:
        tokens, values, slots, begins = template(text, codes)
        lengths = (WINDOW, *short) if bits is not None else (min(WINDOW, len(tokens)),) if len(tokens) else ()
        for length in lengths:
            hashes = windows(tokens, values, slots, length)
            places = np.arange(len(hashes))
            if bits is not None and len(places):
                at = hashes & np.uint64((1 << FILTER_BITS) - 1)
                there = bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1
                if length < SENTENCE:
                    there &= begins[: len(hashes)] & np.concatenate([begins[length:], [True]])
                places = np.flatnonzero(there)
            for place, h in zip(places.tolist(), hashes[places].view(np.int64).tolist()):
                own = slice(place, place + length)
                yield place, h, len(tokens), values[own].view(np.int64), slots[own]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = _Codes()
        for batch in batches:
            rows = [(key, *row) for key, text in zip(batch["id"], batch["text"]) for row in chosen(text or "", codes)]
            yield pd.DataFrame(rows, columns=["id", "place", "hash", "n_tokens", "values", "slots"])

    schema = "id long, place int, hash long, n_tokens int, values array<long>, slots array<boolean>"
    narrow = table.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), "text")
    return narrow.mapInPandas(find, schema)


def window_filter(hashes: DataFrame) -> np.ndarray:
    """A bitmap of the windows' low bits, put together by Spark: ``2 ** FILTER_BITS`` bits whatever the input."""
    low = F.col("hash").bitwiseAND((1 << FILTER_BITS) - 1)
    bytes_set = (
        hashes.select(F.shiftright(low, 3).cast("int").alias("byte"), F.expr("shiftleft(1, cast(hash & 7 as int))").alias("bit"))
        .groupBy("byte")
        .agg(F.bit_or("bit").alias("bits"))
    )
    found = bytes_set.toPandas()
    bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    bits[found["byte"]] = found["bits"]
    return bits


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of ``docs`` (``doc_id``, ``text``) and ``benchmark`` rows (``item_id``, ``text``) that share a question.

    A pair counts when windows that lie at the same distance in both cover at least half of the item's tokens
    (``LEAST_SHARE``) and the values behind the placeholders map one to one. Returns ``doc_id``, ``item_id``,
    ``shared_tokens``, ``item_tokens`` and ``changed_slots``, how many values differ (0: verbatim).

    Items of fewer than 8 tokens must occur word for word, and those of fewer than 5 as a sentence of their own. Null ids
    and null or empty texts match nothing. Repeated rows give one pair. Empty tables give no rows; other columns are not
    read.
    """
    items = _template_windows(benchmark, "item_id")
    short = items.where(F.col("n_tokens") < WINDOW).select("n_tokens").distinct().collect()  # up to 7 numbers
    found = _template_windows(docs, "doc_id", window_filter(items), tuple(sorted(row.n_tokens for row in short)))
    items = items.select("hash", *(F.col(c).alias(f"item_{c}") for c in ("id", "place", "n_tokens", "values", "slots")))
    slots = F.filter(F.arrays_zip("item_values", "values", "item_slots"), lambda x: x["item_slots"])
    pairs = found.join(items, "hash").select(
        F.col("id").alias("doc_id"),
        "item_id",
        (F.col("place") - F.col("item_place")).alias("shift"),
        F.col("item_place").alias("place"),
        F.col("item_n_tokens").alias("item_tokens"),
        F.transform(slots, lambda x: F.struct(x["item_values"].alias("item"), x["values"].alias("doc"))).alias("slots"),
    )
    covered = F.flatten(F.collect_set(F.sequence(F.col("place"), F.least(F.col("place") + WINDOW, "item_tokens") - 1)))
    values = F.array_distinct(F.flatten(F.collect_set("slots")))
    by_place = (
        pairs.groupBy("doc_id", "item_id", "shift", "item_tokens")
        .agg(F.size(F.array_distinct(covered)).alias("shared_tokens"), values.alias("slots"))
        .where(F.col("shared_tokens") >= LEAST_SHARE * F.col("item_tokens"))
    )
    one_to_one = (F.size(F.array_distinct(F.col("slots.item"))) == F.size("slots")) & (
        F.size(F.array_distinct(F.col("slots.doc"))) == F.size("slots")
    )
    changed = F.size(F.filter("slots", lambda x: x["item"] != x["doc"]))
    best = F.max(F.struct("shared_tokens", (-changed).alias("same"), "item_tokens"))
    return (
        by_place.where(one_to_one)
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.shared_tokens", "best.item_tokens", (-F.col("best.same")).alias("changed_slots"))
    )


def run_find_benchmark_items(spark, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question."""
    return find_benchmark_items(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
