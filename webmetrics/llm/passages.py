"""Remove every passage of 50 bytes or more that an earlier document has, and keep its first copy.

Passages are found in suffix order: among suffixes sorted by their bytes and then by document, the longest earlier match
of a suffix is with its neighbours, so one that shares 50 bytes with a smaller document finds it at the head of its run.

No task could sort the suffixes of a whole corpus. Each 50-byte string therefore belongs to the 16 bytes in it that hash
lowest. Neighbouring strings mostly share them and travel together as one stretch of text, and equal strings meet in one
group. A first pass ships only those hashes, as most stretches have one that no other document has, and these can't repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

#: Bytes of the shortest passage, and of the anchor that it is grouped by.
PASSAGE, ANCHOR = 50, 16
#: Bytes of text that a task works on at once, that a group of documents or anchors has, and that one of stretches stands for.
SLICE_BYTES, HOME_BYTES, STRETCH_GROUP_BYTES = 1 << 22, 1 << 24, 1 << 22
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, text as bytes, and where each document begins and the last one ends."""
    texts = pc.fill_null(batch["text"], "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    ids, at = batch["doc_id"].to_numpy(zero_copy_only=False), 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield ids[at:end], data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring passages with one anchor: document, first and last start, and the anchor's hash."""
    if len(data) < PASSAGE:
        return tuple(np.zeros((3, 0), np.int64)) + (np.zeros(0, np.uint64),)
    words = np.ndarray(len(data) - 7, "<u8", data.tobytes(), 0, (1,))
    lowest = (words[:-8] * _A ^ words[8:]) * _B
    lowest ^= lowest >> np.uint64(32)
    lowest *= _A
    places = np.arange(len(lowest), dtype=np.int32)
    for step in (1, 2, 4, 8, 16, PASSAGE - ANCHOR - 31):  # of 2, 4, 8, 16, 32 and then all anchors of a passage
        later = lowest[step:] < lowest[:-step]
        places = np.where(later, places[step:], places[:-step])
        lowest = np.minimum(lowest[step:], lowest[:-step])
    whole = np.ones(len(lowest), bool)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        whole[max(start, end - PASSAGE + 1) : end] = False
    starts = np.flatnonzero(whole)
    if not len(starts):
        return stretches(data[:0], offsets)
    new = np.flatnonzero((np.diff(places[starts]) != 0) | (np.diff(starts) > 1)) + 1
    first, last = starts[np.r_[0, new]], starts[np.r_[new, len(starts)] - 1]
    return np.searchsorted(offsets, first, "right") - 1, first, last, lowest[first]


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin in sorted ones, and the end."""
    return np.r_[0, np.flatnonzero(values[1:] != values[:-1]) + 1, len(values)] if len(values) else np.zeros(1, int)


def _by_group(groups: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """A row per group that holds its part of each column as bytes."""
    order = np.argsort(groups, kind="stable")
    ends = _runs(groups[order])
    names, arrays = ["part"], [pa.array(groups[order][ends[:-1]].astype(np.int64))]
    for name, values in columns.items():
        values = np.ascontiguousarray(values[order])
        arrays.append(pa.array([values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()))
        names.append(name)
    return pa.RecordBatch.from_arrays(arrays, names)


def _joined(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _anchors(docs: DataFrame, groups: int) -> DataFrame:
    """Anchors by group. Those that several documents of a slice share are known to repeat and get code 0.

    A group then gets an anchor once from each slice at most, however many documents have it.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, offsets in _slices(batch):
                doc, first, _, anchors = stretches(data, offsets)
                starts = (first - offsets[doc]).astype(np.int32)
                order = np.lexsort((doc, anchors))
                ends = _runs(anchors[order])
                repeats = doc[order[ends[:-1]]] != doc[order[ends[1:] - 1]]
                known = np.empty(len(doc), bool)
                known[order] = np.repeat(repeats, np.diff(ends))
                codes = (anchors >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
                part = (anchors % np.uint64(groups)).astype(np.int64)
                heads = order[ends[:-1][repeats]]
                yield _by_group(
                    np.r_[np.where(known, doc % groups, part), part[heads]],
                    {
                        "codes": np.r_[np.where(known, np.uint32(0), codes), codes[heads]],
                        "ids": np.r_[ids[doc], ids[doc[heads]]].astype(np.int64),
                        "starts": np.r_[starts, starts[heads]],
                    },
                )

    return docs.mapInArrow(find, "part long, codes binary, ids binary, starts binary")


def _homes(ids: np.ndarray, homes: int, columns: dict[str, np.ndarray]) -> pa.Table:
    """What was found about documents, sorted by id and packed by the group that their texts are in."""
    order = np.argsort(ids, kind="stable")
    columns = {"ids": ids.astype(np.int64)} | columns
    found = _by_group(ids[order] % homes, {name: values[order] for name, values in columns.items()})
    return pa.Table.from_batches([found]).rename_columns(["home", *columns])


def _shared_anchors(homes: int) -> Callable[[pa.Table], pa.Table]:
    """Finds the starts of the stretches whose anchor another document has too."""

    def find(group: pa.Table) -> pa.Table:
        codes, ids, starts = (_joined(group, name, kind) for name, kind in (("codes", "u4"), ("ids", "i8"), ("starts", "i4")))
        order = np.lexsort((ids, codes))
        ends = _runs(codes[order])
        repeats = (ids[order][ends[:-1]] != ids[order][ends[1:] - 1]) | (codes[order][ends[:-1]] == 0)
        chosen = order[np.repeat(repeats, np.diff(ends))]
        return _homes(ids[chosen], homes, {"starts": starts[chosen]})

    return find


def _by_document(found: pa.Table, kinds: dict[str, str]) -> Callable[[int], list[np.ndarray]]:
    """A function that gives what a group has about one document."""
    ids = _joined(found, "ids", "i8")
    order = np.argsort(ids, kind="stable")
    ids, columns = ids[order], [_joined(found, name, kind)[order] for name, kind in kinds.items()]
    return lambda own: [c[np.searchsorted(ids, own) : np.searchsorted(ids, own, "right")] for c in columns]


def _stretches(groups: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Gives the stretches of a group of documents that may repeat, by group of their own.

    Of equal ones in a slice only that of the first document is sent with its text; for others it is known to repeat.
    """

    def find(docs: pa.Table, shared: pa.Table) -> pa.Table:
        results, starts_of = [], _by_document(shared, {"starts": "i4"})
        for batch in docs.combine_chunks().to_batches():
            for ids, data, offsets in _slices(batch):
                doc, first, last, anchors = stretches(data, offsets)
                wanted = [starts_of(own)[0] for own in ids.tolist()]
                sizes = list(map(len, wanted))
                wanted = np.concatenate([*wanted, np.zeros(0, "i4")]) + np.repeat(offsets[:-1], sizes)
                chosen = np.flatnonzero(np.isin(first, wanted))
                chosen = chosen[np.argsort(ids[doc[chosen]], kind="stable")]
                raw, seen, texts = data.tobytes(), {}, []
                for a, b, own in zip(first[chosen].tolist(), last[chosen].tolist(), ids[doc[chosen]].tolist()):
                    text = raw[a : b + PASSAGE]
                    texts.append(text if seen.setdefault(text, own) == own else b"")
                sent = np.array(list(map(len, texts)), np.int64)
                doc, part = doc[chosen], (anchors[chosen] % np.uint64(groups)).astype(np.int64)
                part = np.where(sent > 0, part, doc % groups)
                order = np.argsort(part, kind="stable")
                found = _by_group(
                    part,
                    {
                        "ids": ids[doc].astype(np.int64),
                        "starts": (first[chosen] - offsets[doc]).astype(np.int32),
                        "sizes": (last[chosen] - first[chosen] + PASSAGE).astype(np.uint8),
                        "sent": sent.astype(np.uint8),
                    },
                )
                ends = _runs(part[order])
                text = [b"".join(texts[i] for i in order[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                results.append(found.append_column("text", pa.array(text, pa.binary())))
        return pa.Table.from_batches(results, STRETCHES)

    return find


STRETCHES = pa.schema([("part", pa.int64()), *((name, pa.binary()) for name in ("ids", "starts", "sizes", "sent", "text"))])


def earlier_matches(texts: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of passages that a text of a smaller id has too: the text's number and the place in it."""
    sizes = np.array(list(map(len, texts)), np.int64)
    counts = sizes - PASSAGE + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    data = b"".join(texts)
    words = np.ndarray(len(data) - 7, ">u8", data, 0, (1,))
    at = place + (np.cumsum(sizes) - sizes)[owner]
    columns = [words[at + step].astype(np.uint64) for step in (*range(0, PASSAGE - 8, 8), PASSAGE - 8)]
    order = np.lexsort((ids[owner], *reversed(columns)))
    longer = np.ones(max(0, len(order) - 1), bool)  # neighbours in suffix order that share a whole passage
    for column in columns:
        longer &= column[order][1:] == column[order][:-1]
    head = np.maximum.accumulate(np.where(np.r_[True, ~longer], np.arange(len(order)), 0))
    repeated = np.sort(order[ids[owner[order[head]]] < ids[owner[order]]])
    return owner[repeated], place[repeated]


def _repeated_spans(homes: int) -> Callable[[pa.Table], pa.Table]:
    """Finds the parts of documents that are covered by passages of earlier ones."""

    def find(group: pa.Table) -> pa.Table:
        kinds = (("ids", "i8"), ("starts", "i4"), ("sizes", "u1"), ("sent", "u1"))
        ids, starts, sizes, sent = (_joined(group, name, kind).astype(np.int64) for name, kind in kinds)
        text, ends = b"".join(group["text"].to_pylist()), np.cumsum(sent)
        order = np.argsort(ids, kind="stable")
        seen: dict[bytes, int] = {}
        copies, firsts, texts = [], [], []
        for i, end, size, own in zip(order.tolist(), ends[order].tolist(), sent[order].tolist(), ids[order].tolist()):
            stretch = text[end - size : end]
            if not size or seen.get(stretch, own) != own:
                copies.append(i)
            else:
                seen[stretch] = own
                firsts.append(i)
                texts.append(stretch)
        found = [(ids[copies], starts[copies], starts[copies] + sizes[copies])]
        if texts:
            firsts = np.array(firsts)
            owner, place = earlier_matches(texts, ids[firsts])
            new = np.flatnonzero((np.diff(owner) != 0) | (np.diff(place) != 1)) + 1
            heads, tails = (np.r_[0, new], np.r_[new, len(owner)] - 1) if len(owner) else (new, new)
            of = firsts[owner[heads]]
            found.append((ids[of], starts[of] + place[heads], starts[of] + place[tails] + PASSAGE))
        ids, starts, stops = map(np.concatenate, zip(*found))
        return _homes(ids, homes, {"starts": starts.astype(np.int32), "stops": stops.astype(np.int32)})

    return find


def _cut(docs: pa.Table, repeated: pa.Table) -> pa.Table:
    """Merge each document's spans and remove them."""
    spans_of, sizes, removed, kept = _by_document(repeated, {"starts": "i4", "stops": "i4"}), [], [], []
    for own, text in zip(docs["doc_id"].to_pylist(), docs["text"]):
        raw, merged = (text.as_py() or "").encode(), []
        for start, stop in sorted(zip(*(side.tolist() for side in spans_of(own)))):
            if merged and start <= merged[-1]["stop"]:
                merged[-1]["stop"] = max(merged[-1]["stop"], stop)
            else:
                merged.append({"start": start, "stop": stop})
        edges = [0, *(x for span in merged for x in (span["start"], span["stop"])), len(raw)]
        sizes.append(len(raw))
        removed.append(merged)
        kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
    spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
    columns = [docs["doc_id"], pa.array(sizes, pa.int64()), spans, pa.array(kept, pa.binary())]
    return pa.table(columns, ["doc_id", "n_bytes", "removed", "kept"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove from ``docs`` (``doc_id``, ``text``) all bytes in a 50-byte string that a smaller ``doc_id`` has too.

    Texts count as UTF-8, and as given: what was removed elsewhere still counts. Returns ``doc_id``, ``n_bytes``,
    ``removed`` (spans of bytes, merged and in order) and ``kept``, the remaining bytes, which may cut a character.

    A null text is empty. Rows with one ``doc_id`` don't count as earlier than one another; what one of them loses, all of them do.
    Rows with a null ``doc_id`` take no part and are left out. An empty table gives no rows; other columns aren't read.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    homes, groups = size // HOME_BYTES + 1, size // STRETCH_GROUP_BYTES + 1
    at_home = texts.withColumn("home", F.pmod("doc_id", F.lit(homes))).groupBy("home")  # both uses share one shuffle
    packed = "home long, ids binary, starts binary"
    shared = _anchors(texts, homes).groupBy("part").applyInArrow(_shared_anchors(homes), packed)
    parts = "part long, ids binary, starts binary, sizes binary, sent binary, text binary"
    found = at_home.cogroup(shared.groupBy("home")).applyInArrow(_stretches(groups), parts)
    spans = found.groupBy("part").applyInArrow(_repeated_spans(homes), f"{packed}, stops binary")
    result = "doc_id long, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary"
    return at_home.cogroup(spans.groupBy("home")).applyInArrow(_cut, result)


def run_drop_repeated_passages(spark, folder: str) -> DataFrame:
    """What is left of every document, in figures and as a digest."""
    cut = drop_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
