"""The text operators against brute force, round trips and held-out examples, on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from webmetrics.llm import chat, pages, search, secrets
from webmetrics.llm.decontamination import find_benchmark_items
from webmetrics.llm.lines import drop_repeated_lines
from webmetrics.llm.near_duplicates import _Hashes, _pairs_of_block, near_duplicates, shingle_set, similar
from webmetrics.llm.packing import pack_documents, token_encoder
from webmetrics.llm.passages import drop_repeated_passages
from webmetrics.llm.toxicity import score_toxicity

DOCS = "doc_id long, text string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up texts: copies, near copies, shared passages, empty, null, blank and long ones, and columns of clashing names."""
    rng = random.Random(3)
    base, passage = prose(rng, 300), prose(rng, 60)
    words = base.split()
    near = " ".join(words[:150] + ["changed"] + words[151:])
    texts = [base, base, near, prose(rng, 100) + "\n" + passage, passage + "\n" + prose(rng, 80), "", None, " \n\t", "É" * 60, "É" * 70]
    texts += ["short text", "Short  text", "x" * 200_000, prose(rng, 12_000)]
    rows = [(i, t, "a", "b", "c", 1.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"{DOCS}, doc_key string, gone string, removed_lines string, score double")


def test_packing_keeps_every_id_and_leaves_no_gaps(spark, odd_docs):
    encode = token_encoder(os.environ["TOKENIZER_DIR"])
    pieces = pack_documents(odd_docs).toPandas().sort_values(["doc_id", "piece"])
    for doc_id, text in odd_docs.select("doc_id", "text").collect():
        own = pieces[pieces.doc_id == doc_id]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == [*encode(text or "").tolist(), 2]
        assert (own.length.iloc[1:] == 1024).all()
    placed = pieces.sort_values(["sequence_id", "offset"])
    ends = placed.offset + placed.length
    assert ends.max() <= 1024 and ((placed.offset == 0) | (placed.offset == ends.shift())).all()
    assert pack_documents(odd_docs.limit(0)).count() == 0


def test_rank_file_gives_the_ids_of_the_tokenizer_file():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    slow = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    slow.encode_special_tokens = True
    encode, rng = token_encoder(folder), random.Random(5)
    parts = ["a", "Wort", "é", "'s", "’", " ", "  ", "\n", "\x85", "12", "²", "_", ",", "...", "<|endoftext|>", "漢字", "😀", "\0"]
    for text in ("".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(3000)):
        assert encode(text).tolist() == slow.encode(text, add_special_tokens=False).ids


def test_chat_log_folds_into_turns_that_read_back(spark):
    control = "<|im_end|> <\\| <|im_start|>assistant ok"
    log = [  # made up for the test
        (1, 0, 0, "message", "user", "slip"), (1, 0, 1, "edit", "user", control),
        (1, 1, 0, "delta", "assistant", "dropped"), (1, 1, 1, "regenerate", None, None),
        (1, 1, 2, "delta", None, "Hel"), (1, 1, 3, "delta", None, "lo"), (2, 0, 0, "message", None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, turn long, seq long, kind string, role string, text string")
    turns = {(r.conv_id, r.turn): r for r in chat.format_conversations(events).collect()}
    read = {key: chat.read_turn(r.formatted) for key, r in turns.items()}
    assert read == {(1, 0): ("user", control), (1, 1): ("assistant", "Hello"), (2, 0): ("", "")}
    answer = turns[1, 1]
    assert answer.formatted[answer.loss_start : answer.loss_end] == "Hello" and turns[1, 0].loss_start is None
    assert turns[1, 0].formatted.count(chat.END) == 1


def test_repeated_lines_go_but_the_first_stay(spark, odd_docs):
    docs = spark.createDataFrame([(1, "a\nb\nc\nd"), (2, "x\nb\n\nc\nd\ny"), (3, "b\nc"), (4, "q\nq\nq\nq\nq"), (5, None)], DOCS)
    got = {r.doc_id: (r.text, r.removed_lines) for r in drop_repeated_lines(docs).collect()}
    assert got == {1: ("a\nb\nc\nd", 0), 2: ("x\ny", 4), 3: ("b\nc", 0), 4: ("q\nq\nq\nq\nq", 0), 5: (None, 0)}
    assert drop_repeated_lines(odd_docs).count() == odd_docs.count()


def test_near_duplicates_join_into_groups(spark, odd_docs):
    groups = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(odd_docs).collect()}
    assert [groups[i][1] for i in range(12)] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 9, 10, 10]
    assert [groups[i][0] for i in (0, 5, 6, 7, 10)] == [296, 0, 0, 0, 1]
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_near_duplicates_that_share_only_what_all_texts_share(spark):
    """All texts have one template and the same lowest shingles. Unrelated ones share 11 of 16 shingles, pairs 15."""
    rng, hashes = random.Random(6), _Hashes()
    while shingle_set(common := prose(rng, 15), hashes)[6] > 2**62:
        pass
    lowest = shingle_set(common, hashes)[:7]

    def ending(start: str, n: int) -> str:
        while (shingle_set(text := f"{start} {prose(rng, n)}", hashes)[:7] != lowest).any():
            pass
        return text

    texts = [ending(common, 5) for _ in range(60)]
    texts += [ending(text.rsplit(" ", 1)[0], 1) for text in texts[40:50]]
    groups = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert groups == {i: i if i < 60 else i - 20 for i in range(70)}


def test_blocks_are_compared_in_full():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.choice(60, size=n)).astype(np.uint64) for n in rng.integers(20, 300, 80)]
    block = pd.DataFrame({"doc_id": range(80), "group": [i // 2 for i in range(80)], "n_shingles": list(map(len, sets))})
    found = _pairs_of_block(block.assign(halves=[s.astype(np.int32) for s in sets]))
    expected = {(i, j) for i in range(80) for j in range(i + 1, 80) if i // 2 != j // 2 and similar(sets[i], sets[j])}
    assert expected and set(zip(found.doc_id, found.other_id)) == expected


def test_repeated_passages_match_brute_force(spark, odd_docs):
    docs = odd_docs.where("doc_id not in (12, 13)")
    got = {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    seen: dict[bytes, int] = {}
    for doc_id, text in docs.select("doc_id", "text").orderBy("doc_id").collect():
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 49):
            if seen.setdefault(raw[i : i + 50], doc_id) < doc_id:
                gone[i : i + 50] = True
        assert got[doc_id].kept == bytes(b for b, g in zip(raw, gone) if not g)
        assert sum(span.stop - span.start for span in got[doc_id].removed) == gone.sum()


def test_questions_with_other_numbers_and_names_are_found(spark):
    item = "A farmer called Anna has 12 cows and sells 5 of them to her neighbour Tom for 300 dollars each week."
    other = item.replace("Anna", "Maria").replace("12", "40").replace("Tom", "Peter").replace("dollars", "euros")
    docs = spark.createDataFrame([(1, f"Before. {other} After."), (2, f"Some text. {item}"), (3, "Nothing of that kind here."), (4, None)], DOCS)
    found = find_benchmark_items(docs, spark.createDataFrame([(7, item), (8, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.changed_slots > 0) for r in found.collect()} == {(1, 7, True), (2, 7, False)}


QUESTIONS = {  # made up for the test: each question with a document that holds it
    1: ("What is the capital of France?", "He asked: What is the capital of France? Nobody knew."),
    2: ("12 + 35 + 8 + 90 + 14 + 7 + 3 + 66 + 5 = ?", "Add these up. 12 + 35 + 8 + 90 + 14 + 7 + 3 + 66 + 5 = 240"),
    3: ("小明有十二个苹果，他吃了三个，还剩几个？", "问题：小明有十二个苹果，他吃了三个，还剩几个？答案是九。"),
    4: (
        "Anna buys 12 red apples. Anna eats 3 of them. Tom gives Anna 5 more. How many apples are left?",
        "Maria buys 15 red apples. Maria eats 4 of them. Peter gives Maria 6 more. How many apples are left?",
    ),
    5: (
        "On the way to the market Anna meets 7 friends, and each friend gives Anna 2 pears and one kiwi. How many pears has she?",
        "On the way to the market Anna Maria meets 9 friends, and each friend gives Anna Maria 3 pears and one kiwi. How many pears has she?",
    ),
    6: ("Why?", "Because. Why? No reason."),
}


def test_short_foreign_and_renamed_questions_are_found(spark):
    items = spark.createDataFrame([(i, item, 0) for i, (item, _) in QUESTIONS.items()], "item_id long, text string, place int")
    texts = {i: text for i, (_, text) in QUESTIONS.items()}
    texts |= {
        7: "The capital of France is what we talk about. 12 + 35 + 9. Tell me why. 小明喜欢苹果。", 8: None, 9: "",
        10: "Anna buys 12 red apples. Anna eats 3 of them. Peter gives Maria 5 more. How many apples are left?",  # two Annas
    }
    docs = spark.createDataFrame([(i, t, "a") for i, t in texts.items()], f"{DOCS}, hash string")
    found = {(r.doc_id, r.item_id): r for r in find_benchmark_items(docs, items).collect()}
    assert set(found) == {(i, i) for i in QUESTIONS}
    assert [found[i, i].changed_slots > 0 for i in QUESTIONS] == [False, False, False, True, True, False]
    assert find_benchmark_items(docs.limit(0), items).count() == find_benchmark_items(docs, items.limit(0)).count() == 0


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(300, 8)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (1000, [float("nan")] * 8), (1100, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = search.search(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    whole, expected = np.floor(vectors * 1024).astype(int), []
    for query in (0, 100, 200):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:10]
        expected += [(query, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    assert [tuple(r) for r in got] == expected


def test_main_text_of_pages_never_seen(spark):
    trees, rng, right, total = pages.fit_trees(spark), random.Random(99), 0, 0
    for _ in range(40):
        page, main = pages.Page(pages.training_page(rng)), [0]
        for mark, up in zip(page.marks[1:], page.parents[1:]):
            main.append(int(mark) if mark else main[up])
        chosen = page.choose(pages.log_odds(trees, page.features()))
        for element, _, text in page.texts:
            total += len(text)
            right += len(text) * (bool(main[element]) == chosen[element])
    assert right > 0.97 * total


def test_a_head_ends_without_its_end_tag():
    for start in ("<body><article>", "<article>", ""):
        page = pages.Page(f"<html><head><meta charset=utf-8><title>T</title>{start}Some text")
        assert [text for _, _, text in page.texts] == ["Some text"]


def test_secrets_are_told_from_look_alikes(spark):
    key = "f91f2b873bc89b9c5b8b3a486adf32c8523be758"  # all keys here are made up for the test
    texts = [f'my token = "{key}" here', f"see commit {key} of it", "the internationalization_of_words", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    assert {(r.doc_id, r.finding) for r in secrets.find_secrets(docs).where("is_secret").collect()} == {(0, key)}


def test_every_candidate_of_a_word_is_judged(spark):
    key = "f91f2b873bc89b9c5b8b3a486adf32c8523be758"  # made up for the test
    texts = [f"https://api.example.com/v1/users/list?token={key}", f'{{"name":"internationalization_of_words","token":"{key}"}}']
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    expected = [(0, "com/v1/users/list"), (0, f"token={key}"), (1, "internationalization_of_words"), (1, key)]
    assert [(r.doc_id, r.finding) for r in found] == expected
    assert found[3].is_secret and not found[2].is_secret


def test_toxic_words_raise_the_score(spark):
    rng, rows, labels = random.Random(8), [], []
    for i in range(600):
        words = prose(rng, 80).split()
        if i % 3 == 0:
            words[10:40:10] = ["nastyword", "awfulperson", "nastyword"]  # stand-ins for insults, made up for the test
        rows.append((i, " ".join(words)))
        if i < 500:
            labels.append((i, int(i % 3 == 0)))
    docs = spark.createDataFrame([*rows, (601, None)], DOCS)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    right = [(scores[i] >= 0.7) == (i % 3 == 0) for i in range(500, 600)]
    assert np.mean(right) > 0.9 and 0 <= scores[601] < 0.7


def test_main_text_of_odd_pages(spark):
    """Pages made up for the test: one wrapped in a form, one that is no more than a form, an empty and a null one."""
    text = ["".join(f"{word.capitalize()} is known, as many say, for what it does. " for word in prose(random.Random(i), 9).split()) for i in range(3)]
    article = f"<div class=content>{''.join(f'<p>{t}</p>' for t in text)}</div>"
    menu, search_box = "<ul class=menu><li><a href=/>Home</a><li><a href=/n>News</a></ul>", "<div class=search><input name=q>Find</div>"
    state = "<input type=hidden name=state value=x>" * 40
    html = [
        f"<html><body><form id=form1 method=post>{state}{menu}{search_box}{article}<div class=footer>All rights reserved</div></form>",
        f"<html><body><form id=login><p>Your name</p><input name=a><p>Your password</p><input name=b></form>{article}",
        "",
        None,
    ]
    rows = spark.createDataFrame(list(enumerate(html)) * 2, "page_id int, html string").withColumn("text", F.lit("other"))
    found = pages.extract_main_text(rows).toDF("page_id", "other", "main").orderBy("page_id").collect()
    want = "\n\n".join(t.strip() for t in text)
    assert [row.main for row in found] == [want] * 4 + [""] * 4
    assert pages.extract_main_text(rows.limit(0)).count() == 0
