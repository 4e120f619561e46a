"""Group spelling variants: words that differ by one character, led to the form that is used far more often.

Letters are mapped to a few symbols, which makes many words look alike. Each reduced word generates all reduced words
one edit away, and those that exist in the reduced vocabulary lead to candidates. The original spellings decide.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, functions as F

from .columns import written

#: Letters of a word. Only A-Z are lower-cased.
LETTERS = string.ascii_letters + "".join(map(chr, range(0xC0, 0x100)))
#: The least characters and occurrences of a word.
LEAST_LENGTH, LEAST_COUNT = 7, 2
#: How many times as common as a word its form must be.
RATIO = 10
#: Symbols of the reduced alphabet, at least.
LEAST_SYMBOLS = 4


def words_in(docs: DataFrame) -> DataFrame:
    """Every run of letters of ``docs`` (``doc_id``, ``text``) that is long enough for a word: ``doc_id``, ``word``."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    runs = F.regexp_extract_all(lower, F.lit(f"[A-Za-zÀ-ÿ]{{{LEAST_LENGTH},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _reduced(word: Column, symbols: int) -> Column:
    """``word`` with a symbol from 0 on for each character; all that aren't in ``LETTERS`` have the same."""
    known = F.translate(word, LETTERS, "".join(chr(ord("0") + ord(letter) % symbols) for letter in LETTERS))
    return F.regexp_replace(known, f"[^0-{chr(ord('0') + symbols - 1)}]", "0")


def _neighbours(word: Column, symbols: int) -> Column:
    """The reduced words one edit away from ``word``, and itself, as hashes.

    Edits work both ways, so that a longer word, or one with a higher symbol, is left to generate this one.
    """

    def edited(i: Column, put: Column | str) -> Column:
        return F.concat(F.substring(word, F.lit(1), i), put, F.substring(word, i + 2, F.length(word)))

    places = F.sequence(F.lit(0), F.length(word) - 1)
    lower_symbols = F.array(*(F.lit(chr(ord("0") + s)) for s in range(symbols)))
    shorter = F.transform(places, lambda i: edited(i, F.lit("")))
    replaced = F.transform(
        places,
        lambda i: F.transform(
            F.filter(lower_symbols, lambda s: s < F.substring(word, i + 1, F.lit(1))), lambda s: edited(i, s)
        ),
    )
    return F.array_distinct(F.transform(F.concat(F.array(word), shorter, F.flatten(replaced)), lambda edit: F.xxhash64(edit)))


def _near(vocabulary: DataFrame, symbols: int) -> DataFrame:
    """A row for each word and each other one that differs from it by one character."""
    reduced = vocabulary.withColumn("reduced", _reduced(F.col("word"), symbols))
    left = reduced.select("word", "n", F.explode(_neighbours(F.col("reduced"), symbols)).alias("key"))
    right = reduced.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.xxhash64("reduced").alias("key"))
    same_reduced = F.xxhash64(_reduced(F.col("word"), symbols)) == right["key"]
    pairs = left.join(
        right,
        (left["key"] == right["key"])
        & (~same_reduced | (F.col("word") < F.col("other")))
        & (F.levenshtein("word", "other", 1) == 1),
    )
    there = F.struct("word", "n", "other", "other_n")
    back = F.struct(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")
    )
    return pairs.select(F.explode(F.array(there, back)).alias("pair")).select("pair.*")


def spelling_variants(words: DataFrame, *, ratio: int = RATIO, symbols: int | None = None) -> DataFrame:
    """Group the words of ``words`` (``word``, a row per occurrence) by their spelling.

    Words have at least 7 characters and 2 occurrences. Two are near if one character is inserted, deleted or replaced.
    The form of a word is its most frequent near word (ties: the smallest), if that is ``ratio`` times as frequent.

    Returns a row per word: ``word``, ``form`` (null if it has none), ``root`` (where following the forms ends; the
    word itself if it has none), ``n`` (occurrences), ``n_near`` (near words) and ``form_n`` (occurrences of its form).

    ``symbols`` is the size of the reduced alphabet. By default it grows with the vocabulary, so that a reduced word of
    7 symbols stands for about one word; it has no influence on the result. Null and empty words are left out. An empty
    table gives no rows. Other columns are not read.
    """
    counts = words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = written(counts.where(F.col("n") >= LEAST_COUNT), "vocabulary")
    size, most = vocabulary.agg(F.count("*"), F.max("n")).first()
    symbols = symbols or max(LEAST_SYMBOLS, math.ceil(size ** (1 / LEAST_LENGTH)))

    none = F.lit(None)
    alone = vocabulary.select("word", "n", none.cast("string").alias("other"), none.cast("long").alias("other_n"))
    nearest = F.min(F.when(F.col("other").isNotNull(), F.struct(-F.col("other_n"), F.col("other"))))
    best = alone.union(_near(vocabulary, symbols)).groupBy("word", "n").agg(
        F.count("other").alias("n_near"), nearest.alias("best")
    )
    form_n = -F.col("best.col1")
    has_form = F.coalesce(form_n >= F.col("n") * ratio, F.lit(False))
    found = best.select(
        "word",
        F.when(has_form, F.col("best.other")).alias("form"),
        "n",
        "n_near",
        F.when(has_form, form_n).alias("form_n"),
    )
    found = written(found, "word_forms")

    # Each form is at least ``ratio`` times as frequent as the one before, which bounds how many follow one another.
    links, steps = max(0, math.floor(math.log((most or 1) / LEAST_COUNT, ratio))), found.where("form is not null")
    steps = steps.select(F.col("word").alias("from"), F.col("form").alias("to"))
    roots = steps.withColumnRenamed("to", "root")
    for _ in range(links - 1):
        roots = roots.join(steps.withColumnsRenamed({"from": "root", "to": "next"}), "root", "left").select(
            "from", F.coalesce("next", "root").alias("root")
        )
    with_root = found.join(roots, found["word"] == roots["from"], "left")
    return with_root.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
