"""Near duplicates by Jaccard similarity of five-word shingles, found by partition-and-enumerate signatures.

Sets are grouped in bands of similar size. A band's scheme deals all shingles into partitions of a few shingles each,
and every partition into three parts. Any two of the three make a signature, so two similar sets share one wherever
their differences in a partition fall into one part. Sets that are too small for that enumerate subsets of their first
shingles instead. Documents that share a signature are compared with a few of them first, which joins large groups
cheaply. Whatever is still apart after that is looked up by its rarest shingles, as similar sets must share some of
them, and compared pair by pair. Links between documents join into components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BooleanType
from xxhash import xxh3_64_intdigest

from webmetrics.operators.components import connected_components
from webmetrics.storage import work_dir

#: Words of a shingle, and the least similarity of a link in hundredths.
SHINGLE, SIMILARITY = 5, 75
#: The smallest set of the first band; each band ends at twice the size at which it begins.
FIRST_BAND = 24
#: Partitions that a set takes its signatures from, with 8 shingles each at the end of a band. Two sets at the least
#: similarity fail to agree on any with a chance of about one in a million, and more similar ones far more rarely.
PARTITIONS, PARTITION_SIZE, PARTS = 24, 8, 3

#: Lowest shingles of a whole set, by as many orders, of which each signature also holds one.
LOWEST = 8

#: Documents of a signature that all others are compared with at a time.
HUBS = 1
#: Once a turn links less than this share of the documents that are still apart, the others are compared pair by pair.
LEAST_LINKED = 0.1
#: Counters, as a power of two, that tell rare shingles from common ones. Shingles that share one only look less rare.
COUNTER_BITS = 20
#: Documents with a rare shingle up to which they are paired one by one, and documents of a block if there are more.
FEW, BLOCK = 30, 1000

_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * _B
    x = (x ^ x >> np.uint64(27)) * _C
    return x ^ x >> np.uint64(31)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a text with fewer words is one shingle as a whole."""
    words = (text or "").encode().lower().split()  # of bytes: only A-Z change, and only ASCII white space parts
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = min(len(codes), SHINGLE)
    shingles = np.full(len(codes) - n + 1 if n else 0, n, np.uint64)
    for i in range(n):
        shingles = _mix(shingles * _A + codes[i : i + len(shingles)])
    return np.unique(shingles)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= SIMILARITY * (len(a) + len(b) - shared)


def _small_signatures(shingles: np.ndarray) -> np.ndarray:
    """Subsets of up to three of a set's first shingles. Similar sets share their first three common ones."""
    common = -(-len(shingles) * SIMILARITY // 100)
    size = min(3, common)
    chosen = np.array(list(combinations(shingles[: len(shingles) - common + size], size)), np.uint64)
    result = np.full(len(chosen), size, np.uint64)
    for column in chosen.T:
        result = _mix(result * _A + column)
    return result


def _band_signatures(sets: list[np.ndarray], bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sets by their bands' schemes, and the number of the set that each belongs to."""
    sizes = np.array([len(s) for s in sets])
    owners, shingles = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    partitions = (FIRST_BAND * 2 // PARTITION_SIZE) << bands  # of a whole domain; small ones are dealt several times
    contents = np.zeros(len(sets) * PARTITIONS * PARTS, np.uint64)
    counts = np.zeros(len(contents), np.int64)
    for deal in range(-(-PARTITIONS // (FIRST_BAND * 2 // PARTITION_SIZE))):
        own = partitions[owners].astype(np.uint64)
        drawn = _mix(shingles + np.uint64((deal + 1) * int(_A) % 2**64))
        slots = (drawn >> np.uint64(8)) % own + np.uint64(deal) * own
        used = slots < PARTITIONS
        at = (owners[used] * PARTITIONS + slots[used].astype(np.int64)) * PARTS + (drawn[used] % np.uint64(PARTS)).astype(np.int64)
        np.add.at(contents, at, _mix(shingles[used]))
        counts += np.bincount(at, minlength=len(counts))
    contents, counts = (x.reshape(len(sets), PARTITIONS, PARTS) for x in (contents, counts))
    scheme = (bands[:, None].astype(np.uint64) << np.uint64(32)) + np.arange(PARTITIONS, dtype=np.uint64)
    found = []
    for left_out in range(PARTS):
        a, b = (left_out + 1) % PARTS, (left_out + 2) % PARTS
        signatures = _mix(_mix(contents[:, :, a] * _A + contents[:, :, b]) + _mix(scheme * np.uint64(PARTS) + np.uint64(left_out)))
        rows, slots = np.nonzero(counts[:, :, a] + counts[:, :, b] >= 2)
        found.append((rows, signatures[rows, slots]))
    return tuple(map(np.concatenate, zip(*found)))


def signatures(sets: list[np.ndarray]) -> list[np.ndarray]:
    """The signatures of every set that isn't empty. A set near the end of its band takes those of the next one too."""
    sizes = np.array([len(s) for s in sets])
    own = np.floor(np.log2(np.maximum(sizes, 1) / FIRST_BAND)).astype(int)
    upper = (sizes * 100 >= SIMILARITY * FIRST_BAND * 2.0 ** (own + 1)) & (own >= -1)
    numbers = np.concatenate([np.flatnonzero(own >= 0), np.flatnonzero(upper)])
    result = [[_small_signatures(s)] if 0 < len(s) < FIRST_BAND else [] for s in sets]
    salts = np.arange(1, LOWEST + 1, dtype=np.uint64)[:, None] * _C
    if len(numbers):
        bands = np.concatenate([own[own >= 0], own[upper] + 1])
        rows, found = _band_signatures([sets[i] for i in numbers], bands)
        order = np.argsort(rows, kind="stable")
        for i, own_ones in zip(numbers, np.split(found[order], np.searchsorted(rows[order], np.arange(1, len(numbers))))):
            lowest = _mix(sets[i] ^ salts).min(axis=1)  # keeps unrelated sets that share a common passage apart
            result[i].append(_mix(own_ones * _A + lowest[own_ones % np.uint64(LOWEST)]))
    return [np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.uint64) for parts in result]


def _sets_with_signatures(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _Hashes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                sets = [shingle_set(text, hashes) for text in part["text"]]
                contents = np.array([np.bitwise_xor.reduce(_mix(s + _A)) if len(s) else 0 for s in sets], np.uint64)
                first = ~pd.Series(contents).duplicated().to_numpy()  # copies add nothing
                chosen = iter(signatures([s for s, f in zip(sets, first) if f]))
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"],
                        "n_shingles": [len(s) for s in sets],
                        "content": contents.view(np.int64),
                        "signatures": [next(chosen).view(np.int64) if f else None for f in first],
                    }
                )

    schema = "doc_id long, n_shingles long, content long, signatures array<long>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(find, schema)


@F.pandas_udf(BooleanType())
def _linked(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Whether two texts are similar. Sets are remembered, as the rows of a text come together and share few others."""
    hashes = _Hashes()
    remembered = lru_cache(256)(lambda text: shingle_set(text, hashes))
    for one, other in batches:
        yield pd.Series([similar(remembered(a), remembered(b)) for a, b in zip(one, other)], dtype=bool)


def _with_hubs(rows: DataFrame, n: int) -> DataFrame:
    """Rows of signatures that several groups share, each with up to ``n`` documents of different groups as hubs."""
    part, row = F.pmod(F.xxhash64("group"), F.lit(n)), F.struct("group", "doc_id", "n_shingles")
    hubs = F.array_compact(F.array(*[F.min(F.when(part == i, row)) for i in range(n)]))
    found = rows.groupBy("signature").agg(hubs.alias("hubs"), F.min("group").alias("low"), F.max("group").alias("high"))
    return rows.join(found.where("low != high").select("signature", "hubs"), "signature")


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many texts have a shingle, by its low bits: ``2 ** COUNTER_BITS`` numbers whatever the input."""

    def count_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, counts = _Hashes(), np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, shingle_set(text, hashes) & np.uint64(len(counts) - 1), 1)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"counter": used, "n": counts[used]})

    found = texts.select("text").mapInPandas(count_shingles, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << COUNTER_BITS, np.int32)
    counts[found["counter"]] = np.minimum(found["n"], np.iinfo(np.int32).max)
    return counts


def _by_rarity(texts: DataFrame) -> DataFrame:
    """Low halves of each text's shingles, rarest first, and its rarest ones whole.

    Similar sets share one of these. The smaller set has it among its first ``n_rarest`` ones, which are fewer: it shares
    more of its own shingles with a larger set than the larger one does with it.
    """
    counts = _shingle_counts(texts)

    def order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _Hashes()
        for batch in batches:
            halves, rare = [], []
            for text in batch["text"]:
                shingles = shingle_set(text, hashes)
                shingles = shingles[np.argsort(counts[shingles & np.uint64(len(counts) - 1)], kind="stable")]
                halves.append(shingles.astype(np.uint32).view(np.int32))
                rare.append(shingles[: len(shingles) + 1 - -(-len(shingles) * SIMILARITY // 100)].view(np.int64))
            rarest = [len(h) + 1 - -(-2 * SIMILARITY * len(h) // (100 + SIMILARITY)) for h in halves]
            yield batch[["doc_id", "group", "n_shingles"]].assign(halves=halves, rare=rare, n_rarest=rarest)

    schema = "doc_id long, group long, n_shingles long, halves array<int>, rare array<long>, n_rarest int"
    return texts.select("doc_id", "group", "n_shingles", "text").mapInPandas(order, schema)


def _pairs_of_block(block: pd.DataFrame) -> pd.DataFrame:
    """Pairs of different groups that are similar by the halves of their shingles, which share no less than the whole ones."""
    sizes, groups, ids = (block[c].to_numpy() for c in ("n_shingles", "group", "doc_id"))
    owners = np.repeat(np.arange(len(block)), [len(x) for x in block["halves"]])
    _, columns, counts = np.unique(np.concatenate(block["halves"].to_list()), return_inverse=True, return_counts=True)
    several = counts[columns] > 1
    owners, columns = owners[several], (np.cumsum(counts > 1) - 1)[columns[several]]
    by_column = np.argsort(columns, kind="stable")
    owners, columns = owners[by_column], columns[by_column]
    shared = np.zeros((len(block), len(block)), np.float32)
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
        own = slice(*np.searchsorted(columns, (start, start + 4096)))
        held = np.zeros((len(block), 4096), np.float32)
        np.add.at(held, (owners[own], columns[own] - start), 1)
        shared += held @ held.T
    alike = (100 + SIMILARITY) * shared >= SIMILARITY * (sizes[:, None] + sizes)
    one, other = np.nonzero(alike & (groups[:, None] < groups))
    return pd.DataFrame({"group": groups[one], "doc_id": ids[one], "other_group": groups[other], "other_id": ids[other]})


def _remaining_pairs(texts: DataFrame, kept: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Pairs of ``texts`` (``doc_id``, ``group``, ``n_shingles``, ``text``) of different groups, all similar ones among them."""
    sets = kept(_by_rarity(texts), "by_rarity")
    rows = sets.select("doc_id", "group", "n_shingles", "n_rarest", F.posexplode("rare").alias("at", "key"))
    rows = rows.select("doc_id", "group", "n_shingles", "key", (F.col("at") < F.col("n_rarest")).alias("rarest"))
    # The smaller set of a pair has the key among its rarest ones, so a key leads from these to larger sets only.
    smallest = F.min(F.when(F.col("rarest"), F.col("n_shingles"))).alias("smallest")
    keys = rows.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), smallest)
    keys = keys.where("low != high and smallest is not null").select("key", "smallest")
    rows = kept(rows.join(keys, "key").where("n_shingles >= smallest").drop("smallest"), "keys")
    rows = rows.join(rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key")
    few = rows.where(F.col("size") <= FEW)
    others = few.select(
        "key", F.col("doc_id").alias("other_id"), F.col("group").alias("other_group"), F.col("n_shingles").alias("other_n"),
        F.col("rarest").alias("other_rarest"),
    )
    pairs = few.join(others, "key").where("group < other_group")
    pairs = pairs.where(F.when(F.col("n_shingles") <= F.col("other_n"), F.col("rarest")).otherwise(F.col("other_rarest")))
    pairs = pairs.where(100 * F.least("n_shingles", "other_n") >= SIMILARITY * F.greatest("n_shingles", "other_n"))
    pairs = pairs.select("group", "doc_id", "other_group", "other_id")
    n = F.ceil(F.col("size") / BLOCK).cast("int")
    own, other = F.pmod(F.xxhash64("doc_id"), n).cast("int"), F.col("other")
    blocks = rows.where(F.col("size") > FEW).select("key", "doc_id", own.alias("own"), F.explode(F.sequence(F.lit(0), n - 1)).alias("other"))
    blocks = blocks.select("key", "doc_id", F.least("own", other).alias("one"), F.greatest("own", other).alias("other"))
    blocks = blocks.join(sets.drop("rare", "n_rarest"), "doc_id").groupBy("key", "one", "other")
    pairs = pairs.union(blocks.applyInPandas(_pairs_of_block, "group long, doc_id long, other_group long, other_id long"))
    b = F.struct(F.col("other_group").alias("group"), F.col("other_id").alias("doc_id"))
    return pairs.select(F.struct("group", "doc_id").alias("a"), b.alias("b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Components of ``docs`` (``doc_id``, ``text``) linked by a similarity of 0.75 or more.

    Returns a row per row of ``docs``: ``doc_id``, ``n_shingles`` (the size of its set) and ``component_id``, the
    smallest ``doc_id`` that links lead to, its own included.

    Null, empty and blank texts have no shingles and no links. Rows with a null ``doc_id`` are linked with nothing and
    have a null component. Repeated rows are all returned. An empty table gives no rows; other columns are not read.

    Every document is compared with the first one that shares a signature with it. Where that doesn't connect them all,
    they are compared with the next one, as long as that links many. Those that still share a signature with another
    group are then compared with all documents that they can be similar to.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near_duplicates")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    sets = kept(_sets_with_signatures(docs), "sets")
    known = sets.where("doc_id is not null and n_shingles > 0")
    copies = known.groupBy("n_shingles", "content").agg(
        F.min("doc_id").alias("dst"), F.min(F.when(F.col("signatures").isNotNull(), F.col("doc_id"))).alias("chosen")
    )
    links = known.join(copies, ["n_shingles", "content"]).select(F.col("doc_id").alias("src"), "dst").where("src != dst")
    rows = known.join(copies.select(F.col("chosen").alias("doc_id")), "doc_id", "left_semi")
    rows = rows.select(F.explode("signatures").alias("signature"), "doc_id", "n_shingles", F.col("doc_id").alias("group"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        pairs = pairs.distinct().join(texts.toDF("first", "one"), F.col("a.doc_id") == F.col("first"))
        pairs = pairs.join(texts.toDF("second", "other"), F.col("b.doc_id") == F.col("second"))
        found = pairs.where(_linked("one", "other")).select(F.col("b.group").alias("src"), F.col("a.group").alias("dst"))
        return kept(found.distinct(), name)

    for turn in count():
        shared = kept(_with_hubs(rows, HUBS), f"shared{turn}")
        if turn:
            apart = kept(shared.select("doc_id", "group", "n_shingles").distinct(), f"apart{turn}")
            n = apart.count()
            if not n:
                break
            if turn > 1 and found.count() < LEAST_LINKED * n:
                links = links.union(linked(_remaining_pairs(apart.join(texts, "doc_id"), kept), "last_links"))
                break
        pairs = shared.select("doc_id", "n_shingles", "group", F.explode("hubs").alias("hub")).where("group != hub.group")
        smaller, larger = F.least("n_shingles", "hub.n_shingles"), F.greatest("n_shingles", "hub.n_shingles")
        pairs = pairs.where(100 * smaller >= SIMILARITY * larger)
        a, b = F.struct("group", "doc_id"), F.struct("hub.group", "hub.doc_id")
        found = linked(pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")), f"links{turn}")
        links = links.union(found)
        merged = connected_components(found).toDF("group", "merged")
        rows = shared.where(~F.exists("hubs", lambda hub: hub["doc_id"] == F.col("doc_id"))).join(merged, "group", "left")
        rows = rows.select("signature", "doc_id", "n_shingles", F.coalesce("merged", "group").alias("group"))
    components = connected_components(links)
    named = sets.select("doc_id", "n_shingles").join(components.toDF("doc_id", "component_id").distinct(), "doc_id", "left")
    return named.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def run_near_duplicates(spark, folder: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
