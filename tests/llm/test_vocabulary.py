"""Window packing, spelling variants and vocabulary comparison against brute force, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from webmetrics.llm.divergence import PART, count_terms, source_divergence
from webmetrics.llm.packing import token_encoder
from webmetrics.llm.spelling import spelling_variants, words_in
from webmetrics.llm.windows import RoomTree, best_fit_decreasing, fill_windows, pack_windows


def test_room_tree_finds_the_tightest_window():
    rng, tree, rooms = random.Random(1), RoomTree(60), []
    for window in range(2000):
        if rng.random() < 0.55:
            rooms.append((rng.randint(1, 60), window))
            tree.add(*rooms[-1])
            continue
        length = rng.randint(1, 60)
        room = min((room for room, _ in rooms if room >= length), default=None)
        found = tree.take_tightest(length)
        assert (found and found[1]) == room
        if found:
            rooms.remove((room, found[0]))


def test_best_fit_decreasing_places_pieces_as_by_hand():
    pieces = [(i, 0, length) for i, length in enumerate([3, 7, 5, 2, 6, 1])]
    assert best_fit_decreasing(pieces, 10) == [
        [(1, 0, 7), (0, 0, 3)],
        [(4, 0, 6), (3, 0, 2), (5, 0, 1)],
        [(2, 0, 5)],
    ]


@pytest.mark.parametrize("lengths", [[], [1], [64], [65], [200, 3], [40] * 30, list(range(1, 150))])
def test_windows_hold_every_id_once_and_need_no_padding(lengths):
    windows = list(fill_windows(lengths, 64))
    held = sorted(piece for window in windows for piece in window)
    for document, length in enumerate(lengths):
        own = [(start, n) for d, start, n in held if d == document]
        assert [start for start, _ in own] == np.cumsum([0, *(n for _, n in own[:-1])]).tolist() and sum(n for _, n in own) == length
    assert all(sum(n for *_, n in window) in (1, 2, 4, 8, 16, 32, 64) for window in windows)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: empty, null, blank, long and repeated ones, with letters beyond ASCII and a control string."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(300)]
    given = [" ".join(rng.choices(words, k=rng.randint(1, 900))) for _ in range(60)]
    return [*given, given[0], "", None, " \n\t", "x" * 30_000, "ends<|endoftext|> here", "ÀÉ×÷ÿ 漢字漢字 42"]


def test_packed_documents_read_back(spark, texts):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    for control_ids, parts in ((False, 1), (True, 3)):
        encode = token_encoder(os.environ["TOKENIZER_DIR"], control_ids)
        packed = pack_windows(docs.repartition(parts), control_ids=control_ids, group_ids=20_000)
        pieces = packed.toPandas().sort_values(["doc_id", "start"])
        for doc_id, text in enumerate(texts):
            own, ids = pieces[pieces.doc_id == doc_id], [*encode(text or "").tolist(), 1]
            assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == ids and set(own.doc_tokens) == {len(ids)}
            assert own.start.tolist() == np.cumsum([0, *own.length[:-1]]).tolist()
        placed = pieces.sort_values(["sequence_id", "offset"])
        ends = placed.offset + placed.length
        assert ((placed.offset == 0) | (placed.offset == ends.shift())).all()
        assert set(ends.groupby(placed.sequence_id).max()) <= {2**i for i in range(12)}
    assert 50256 in np.frombuffer(b"".join(pieces[pieces.doc_id == texts.index("ends<|endoftext|> here")]["ids"]), "<u4")
    assert pack_windows(docs.limit(0)).count() == 0


def _one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("symbols", [None, 2, 11])
def test_spelling_variants_match_brute_force(spark, symbols):
    rng = random.Random(3)
    letters = "abcxyzéÉжб9"
    stems = ["".join(rng.choices(letters, k=rng.randint(7, 9))) for _ in range(12)]
    counts: Counter[str] = Counter()
    for stem in stems:
        for _ in range(14):
            word, at = rng.choice([stem, *counts]), rng.randrange(8)
            word = word[:at] + rng.choice(["", rng.choice(letters), rng.choice(letters) + word[at : at + 1]]) + word[at + 1 :]
            counts[word] += rng.choice([1, 2, 3, 25, 260])
        counts[stem] += 2600
    counts |= {"aabbccx": 2, "aabbccxy": 25, "aabbccxyz": 260}  # each is the form of the one before
    rows = [(word, n, "z") for word, n in counts.items()] + [("", 5, "z"), (None, 5, "z")]
    table = spark.createDataFrame(rows, "word string, times int, form string")
    got = spelling_variants(table.select("word", "form", F.explode(F.sequence(F.lit(1), "times")).alias("n")), symbols=symbols)
    kept = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    near = {a: [b for b in kept if _one_apart(a, b)] for a in kept}
    best = {a: min(bs, key=lambda b: (-kept[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in best.items() if kept[b] >= 10 * kept[a]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    expected = {(a, form.get(a), root(a), n, len(near[a]), kept[form[a]] if a in form else None) for a, n in kept.items()}
    assert len({root(a) for a in form}) > 3 and any(form.get(b) for b in form.values())
    assert {tuple(r) for r in got.collect()} == expected
    assert spelling_variants(table.limit(0)).count() == 0


def test_words_are_runs_of_letters(spark):
    rows = [(1, "Straßen und ÉCOLES_normales, abcdefg1hijklmn"), (2, None), (3, ""), (None, "a " * 50_000 + "letters")]
    got = words_in(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.word for r in got) == ["abcdefg", "hijklmn", "letters", "normales", "straßen"]


def terms_of(text: str) -> list[str]:
    lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text)
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)


def test_terms_of_long_texts_are_whole():
    text = "Ein LANGER Text\x85\u00a0É_1 " * (PART // 20) + "漢字" * PART
    assert count_terms(text.encode()) == Counter(term.encode() for term in terms_of(text))


def test_source_divergence_matches_brute_force(spark, texts):
    rng = random.Random(4)
    rows = [(t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "dé", None, "é"]), 0) for t in texts]
    rows += [("once", "xx", "a", 0), (None, "xx", "b", 0), ("the the The", "en", "only", 0), ("", "en", "silent", 0)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, share int")
    settings = {"top_terms": 7, "block_sources": 2, "block_terms": 40}
    got = [tuple(r) for r in source_divergence(docs, **settings).collect()]

    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source, _ in rows:
        terms = Counter(terms_of(text or ""))
        groups.add((lang or "", source or ""))
        documents[lang or ""].update(terms.keys())
        for group in ((lang or "", source or ""), (lang or "", None)):
            counts[group].update(terms)
    expected = []
    for lang, source in groups:
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(of: str | None) -> dict[str, int]:
            total = sum(counts[lang, of][t] for t in kept)
            return {t: 1 + 10**9 * (counts[lang, of][t] + 1) // (total + len(kept)) for t in kept}

        p, q = shares(source), shares(None)
        pairs = {other: sum((p[t] - v) ** 2 // v for t, v in shares(other).items()) for g, other in groups if g == lang and other != source}
        terms = {t: (p[t] - q[t]) ** 2 // q[t] for t in kept if counts[lang, source][t] and p[t] > q[t]}
        for part, values, most in (("pair", pairs, 99), ("term", terms, 7)):
            ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
            expected += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    assert len(expected) > 60 and sorted(got) == sorted(expected)
    assert source_divergence(docs.limit(0)).count() == 0
