"""Near-duplicate detection by MinHash with tensored banding.

Texts are alike when their sets of word shingles have a Jaccard similarity of at
least a threshold; a ``Likeness`` states both. Ordinary banding needs one group of minhashes for each
hash table. Here a few small groups are computed once, and every pair of them
forms the key of a table, so 10 groups of 2 minhashes serve 45 tables: two texts
meet when any two groups agree. Right at the threshold that misses about one pair in 10,000.

Texts with equal shingle sets are merged first, so a text with any number of copies
counts once. In every table bucket the member that meets most others leads, every text is
compared with its foremost leader, and links are confirmed on the full shingle sets. This
joins most copies cheaply, and no bucket is expanded into pairs.

An exact step then finds every link that is left between the groups. Alike texts always share one of their
rarest shingles (prefix filtering), so texts of different groups that share one are compared: first by
length and by bit sketches, which can only understate how much two texts differ, then on the full shingle sets.

Null texts and texts without words have no shingles and are linked with nothing. A text with fewer words than
a shingle is one shingle. Repeated rows are copies of each other. Documents without an id
are never linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.llm.hashing import scramble, seeds, window_hashes, word_hashes
from rowmill.operators.graph import linked_groups
from rowmill.session import materialize, use_small_batches
from rowmill.sources.tables import read_table

PER_COLLECTION = 2
RARITY_BITS = 20
SLICE = 1024
CHARACTERS_AT_ONCE = 1 << 18
SKETCH_BITS = 2048
BLOCK_ROWS = 1000
NO_ID = -(2**63)


class Likeness(NamedTuple):
    """When texts are alike, and how many groups of minhashes are needed to find them."""

    words: int
    threshold: float
    collections: int


SHORT_SHINGLES = Likeness(3, 0.85, 10)
LONG_SHINGLES = Likeness(5, 0.8, 12)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The sorted, distinct hashes of the text's shingles, A-Z and a-z being equal."""
    words = word_hashes(np.frombuffer((text or "").encode(), np.uint8), fold_case=True)
    return np.unique(window_hashes(words, min(width, len(words)) or 1))


def collections(shingles: np.ndarray, n: int) -> np.ndarray:
    """The values of ``n`` groups of minhashes."""
    least = np.array([scramble(shingles * factor).min() for factor in seeds(n * PER_COLLECTION, 5)])
    groups = least.reshape(n, PER_COLLECTION) * seeds(PER_COLLECTION, 6)
    return scramble(groups.sum(axis=1, dtype=np.uint64))


def percent(threshold: float) -> int:
    """The threshold in whole percent, so that comparisons with it are exact."""
    return round(100 * threshold)


def rarest(shingles: np.ndarray, common: np.ndarray, threshold: float) -> np.ndarray:
    """The text's first shingles in one order for all texts, rare ones first: so many that a text without any of them is not alike.

    ``common`` has a level for each value of the hashes' upper ``RARITY_BITS``. It only decides how
    many texts meet; any levels give the same links.
    """
    level = common[shingles >> np.uint64(64 - RARITY_BITS)].astype(np.uint64)
    ordered = (level << np.uint64(56)) | (shingles & np.uint64(2**56 - 1))
    needed = -(-percent(threshold) * len(shingles) // 100)
    return np.partition(ordered, len(shingles) - needed)[: len(shingles) - needed + 1]


def sketch(shingles: np.ndarray, bits: int = SKETCH_BITS) -> bytes:
    """For each of ``bits`` parts of the shingles, whether their number is odd. Sketches differ in no more bits than the sets in shingles."""
    return np.packbits(np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def fine_sketch(shingles: np.ndarray) -> bytes:
    """A sketch with at least one bit for each shingle, so that it tells long texts apart too."""
    return sketch(shingles, max(8, 1 << (len(shingles) - 1).bit_length()))


def differing_bits(a: bytes, b: bytes) -> int:
    """In how many bits two fine sketches differ; the longer one is folded to the length of the other."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def common_levels(docs: DataFrame, width: int) -> np.ndarray:
    """How common shingles are in all of ``docs``, by the upper bits of their hashes.

    Texts are hashed several at a time, so the few shingles that run from one text into the next count too.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << RARITY_BITS, dtype=np.int64)
        for batch in batches:
            texts = batch["text"].fillna("")
            for _, some in texts.groupby(texts.str.len().cumsum() // CHARACTERS_AT_ONCE):
                raw = np.frombuffer("\n".join(some).encode(), np.uint8)
                shingles = window_hashes(word_hashes(raw, fold_case=True), width)
                np.add.at(total, (shingles >> np.uint64(64 - RARITY_BITS)).astype(np.int64), 1)
        slices = total.reshape(-1, SLICE)
        yield pd.DataFrame({"slice": np.arange(len(slices)), "counts": [s.tobytes() for s in slices]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in parts["counts"])
        return pd.DataFrame({"slice": parts["slice"][:1], "counts": [total.tobytes()]})

    layout = "slice long, counts binary"
    counted = docs.select("text").mapInPandas(count, layout).groupBy("slice").applyInPandas(add, layout).toPandas()
    counts = np.frombuffer(b"".join(counted.sort_values("slice")["counts"]), np.int64)
    return (4 * np.log2(counts + 1.0)).astype(np.uint8)


def signatures(docs: DataFrame, rule: Likeness) -> DataFrame:
    """``doc_id, n_shingles, same`` (a digest of the shingle set), ``groups`` (the collections' values), ``rare``, ``sketch`` and ``fine`` (its fine sketch)."""
    levels = docs.sparkSession.sparkContext.broadcast(common_levels(docs, rule.words))
    columns = ["doc_id", "n_shingles", "same", "groups", "rare", "sketch", "fine"]

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                s = shingle_set(text, rule.words)
                if len(s):
                    digest = hashlib.blake2b(s.tobytes(), digest_size=16).digest()
                    values = collections(s, rule.collections).view(np.int64)
                    rare = rarest(s, levels.value, rule.threshold).view(np.int64)
                    rows.append((doc_id, len(s), digest, values, rare, sketch(s), fine_sketch(s)))
                else:
                    rows.append((doc_id, 0, None, None, None, None, None))
            yield pd.DataFrame(rows, columns=columns)

    # A column of whole numbers with nulls would reach pandas as floats, which do not hold every id.
    named = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    signed = named.mapInPandas(sign, "doc_id long, n_shingles long, same binary, groups array<long>, rare array<long>, sketch binary, fine binary")
    return signed.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def candidate_links(texts: DataFrame, n_groups: int) -> DataFrame:
    """``id, leader``: every text with the foremost leader of the buckets it is in, the one that shares
    group values with most texts.

    ``texts`` has ``id`` and ``groups`` (``n_groups`` values) and is read several times, so pass a stored table.
    """
    values = texts.select("id", F.posexplode("groups").alias("group", "value"))
    crowds = materialize(
        values.groupBy("group", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "minhash_crowds"
    )
    met = materialize(values.join(crowds, ["group", "value"]).groupBy("id").agg(F.sum("n").alias("met")), "minhash_met")
    groups = F.col("groups")
    keys = F.array(*[F.xxhash64(F.lit(i), F.lit(j), groups[i], groups[j]) for i, j in combinations(range(n_groups), 2)])
    tables = texts.join(met, "id").select("id", "met", F.explode(keys).alias("key"))
    leaders = materialize(
        tables.groupBy("key")
        .agg(F.max(F.struct("met", (-F.col("id")).alias("minus_id"))).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("key", (-F.col("first.minus_id")).alias("leader"), F.col("first.met").alias("leader_met")),
        "minhash_leaders",
    )
    return materialize(
        tables.select("id", "key").join(leaders, "key").where("id != leader")
        .groupBy("id").agg(F.max(F.struct("leader_met", "leader")).alias("first")).select("id", "first.leader"),
        "minhash_candidates",
    )


def shingle_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``id, shingles`` (binary) of the documents whose id is in ``wanted``.

    The wanted ids grow with the corpus, so they are never broadcast. Texts are compressed before they move.
    """

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "packed": [press.compress((t or "").encode()) for t in batch["text"]]})

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        press = zstandard.ZstdDecompressor()
        for batch in batches:
            texts = (press.decompress(p).decode() for p in batch["packed"])
            yield pd.DataFrame({"id": batch["id"], "shingles": [shingle_set(t, width).tobytes() for t in texts]})

    named = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    chosen = named.mapInPandas(packed, "id long, packed binary").join(wanted.hint("merge"), "id", "left_semi")
    return materialize(chosen.mapInPandas(shingled, "id long, shingles binary"), "shingle_sets")


def alike(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``id, leader`` (and their other columns) whose full shingle sets are alike."""

    def one(x: bytes, y: bytes) -> bool:
        x, y = np.frombuffer(x, np.int64), np.frombuffer(y, np.int64)
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= percent(threshold) * (len(x) + len(y) - both)

    @F.pandas_udf("boolean")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([one(x, y) for x, y in zip(a, b)], dtype=bool)

    led = sets.select(F.col("id").alias("leader"), F.col("shingles").alias("leader_shingles"))
    joined = pairs.join(sets, "id").join(led, "leader")
    return materialize(
        joined.where(compared(F.col("shingles"), F.col("leader_shingles"))).select(*pairs.columns), "alike_texts"
    )


def close_pairs(members: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """``id, leader, group, leader_group`` of the texts of different groups that share a ``key`` and may be alike by size and sketch."""
    members = members.sort_values(["key", "low", "high", "n_shingles"])
    ids, groups, sizes, own = (members[c].to_numpy() for c in ("id", "group", "n_shingles", "block"))
    within = (members["low"] == members["high"]).to_numpy()
    bits = np.frombuffer(b"".join(members["sketch"]), np.uint64).reshape(len(ids), -1)
    places = members[["key", "low", "high"]].to_numpy()
    starts = np.flatnonzero(np.r_[True, (places[1:] != places[:-1]).any(axis=1), True])
    least = percent(threshold)
    found = []
    for start, end in zip(starts[:-1], starts[1:]):
        ends = start + np.searchsorted(sizes[start:end], sizes[start:end] * 100 // least, side="right")
        for i, last in zip(range(start, end), ends):
            others = np.arange(i + 1, last)
            others = others[(groups[others] != groups[i]) & (within[i] | (own[others] != own[i]))]
            if len(others):
                differing = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
                others = others[differing * (100 + least) <= (100 - least) * (sizes[others] + sizes[i])]
                found.append(np.stack([np.full(len(others), i), others]))
    a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), dtype=np.int64)
    pairs = pd.DataFrame({"id": ids[a], "leader": ids[b], "group": groups[a], "leader_group": groups[b]})
    return pairs.drop_duplicates()


def maybe_alike(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose fine sketches do not rule out that they are alike. Shingle sets are many times larger, so only
    these pairs get theirs."""
    least = percent(threshold)

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
        allowed = (100 - least) * sizes
        return pd.Series([differing_bits(x, y) * (100 + least) <= most for x, y, most in zip(a, b, allowed)], dtype=bool)

    own = texts.select("id", "fine", "n_shingles")
    led = own.toDF("leader", "leader_fine", "leader_shingles")
    both = pairs.join(own, "id").join(led, "leader")
    kept = both.where(near("fine", "leader_fine", F.col("n_shingles") + F.col("leader_shingles")))
    return materialize(kept.select(*pairs.columns), "likely_pairs")


def pairs_between(texts: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """``id, leader, group, leader_group``: all texts of different groups that may be alike.

    ``groups`` has ``id, group``. The texts that share a rare shingle are dealt into blocks of about ``BLOCK_ROWS``, and every
    two blocks are compared in a task of their own choice, so a shingle of many texts is spread over tasks.
    """
    keys = texts.select("id", F.explode("rare").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    members = materialize(keys.join(shared, "key").join(groups, "id"), "shared_shingles")
    several = materialize(
        members.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("least"), F.max("group").alias("most"))
        .where("least != most")
        .select("key", F.ceil(F.col("n") / F.lit(BLOCK_ROWS)).alias("blocks")),
        "open_shingles",
    )
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    dealt = (
        members.join(several, "key")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("key", "id", "group", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    dealt = materialize(dealt, "shingle_blocks")
    parts = F.lit(dealt.count() // BLOCK_ROWS + 1)
    return materialize(
        dealt.join(texts.select("id", "n_shingles", "sketch"), "id")
        .groupBy(F.pmod(F.xxhash64("key", "low", "high"), parts).alias("part"))
        .applyInPandas(lambda m: close_pairs(m, threshold), "id long, leader long, group long, leader_group long")
        .distinct(),
        "close_pairs",
    )


def near_duplicate_groups(docs: DataFrame, rule: Likeness) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the least id that can be reached over links.
    """
    use_small_batches(docs.sparkSession)
    signed = materialize(signatures(docs, rule), "minhash_signatures")
    texts = materialize(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("same")
        .agg(F.min("doc_id").alias("id"), *[F.any_value(c).alias(c) for c in ("n_shingles", "groups", "rare", "sketch", "fine")]),
        "distinct_texts",
    )
    both = lambda pairs: pairs.select("id").union(pairs.select(F.col("leader").alias("id"))).distinct()
    first = candidate_links(texts, rule.collections)
    led = linked_groups(alike(first, shingle_sets(docs, both(first), rule.words), rule.threshold), "id", "leader")
    groups = materialize(
        texts.select("same", "id").join(led.withColumnRenamed("node", "id"), "id", "left")
        .select("same", "id", F.coalesce("least", "id").alias("group")),
        "led_groups",
    )
    rest = maybe_alike(pairs_between(texts, groups.select("id", "group"), rule.threshold), texts, rule.threshold)
    links = alike(rest, shingle_sets(docs, both(rest), rule.words), rule.threshold)
    joined = linked_groups(links, "group", "leader_group").withColumnRenamed("node", "group")
    named = materialize(
        groups.join(joined, "group", "left").select("same", F.coalesce("least", "group").alias("component_id")), "near_groups"
    )
    return signed.join(named, "same", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, rule: Likeness = LONG_SHINGLES) -> DataFrame:
    """``docs`` with only the first document of each group of near duplicates; rows without an id stay."""
    groups = near_duplicate_groups(docs.select("doc_id", "text"), rule)
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_other"))
    return docs.join(others, docs["doc_id"].cast("long") == F.col("_other"), "left_anti")


def near_duplicate_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and whether it is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, table_dir, "documents"), SHORT_SHINGLES)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
