"""Removal of repeated passages: every byte covered by a string of ``LENGTH`` bytes that starts at two places or more.

Sorting all suffixes of a corpus would answer this, but only groups of equal strings matter, not their order. So the
positions are put into buckets that are refined until equal strings of the full length are left together:

1. Strings share a bucket when their leading ``GRAM`` is equal, the ``GRAM`` bytes of least hash inside them. Equal strings always do. A
   text's neighbouring strings have the same leading gram, so one mark stands for a whole run of them.
2. Buckets with one mark are dropped. Where all marks of a bucket have the same surroundings, all their strings repeat.
3. Marks with different surroundings bring their bytes along, and their positions are refined by bucket pointers: positions in buckets of
   equal 8-byte grams are sorted by the bucket of the position 8 bytes on, which gives buckets of 16 bytes, then 32, and so on.
   Each round uses the pointers of the round before, and positions that are alone are left out of later rounds.

Buckets of more than ``CROWD`` marks are not put into one task; their strings are grouped over all tasks by a digest.
Matches never cross texts, may overlap, and are judged on the whole texts as they came in. Null texts count as empty; texts shorter than ``LENGTH``
stay whole. Repeated rows are repeats of each other, with or without an id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.llm.hashing import scramble, seeds
from rowmill.session import materialize, use_small_batches
from rowmill.sources.tables import read_table

LENGTH = 400
GRAM = 128
FIRST_GRAM = 8
SEGMENT = 1 << 22
TASK_MARKS = 500
CROWD = 10_000

_NEAR, _FAR = seeds(2, 7)
_BYTE = seeds(256, 8)
_UPPER = np.uint64(0xFFFFFFFF00000000)
_MARKS = "array<struct<gram:long,around:long,start:long,strings:int>>"


def _joined(hashes: np.ndarray, by: int) -> np.ndarray:
    """From hashes of strings of some length those of the strings that reach ``by`` bytes further."""
    return scramble(hashes[: len(hashes) - by] * _NEAR + hashes[by:] * _FAR)


def marks(raw: np.ndarray) -> np.ndarray:
    """For each run of strings with one leading gram: hash of the gram, hash of all bytes the run covers, first start, number of strings."""
    if len(raw) < LENGTH:
        return np.empty((4, 0), dtype=np.int64)
    hashes, length = _BYTE[raw], 1
    while length < GRAM:
        hashes = _joined(hashes, length)
        length *= 2
    grams = hashes
    # The upper half decides; among equal grams the position below it makes the first one lead.
    least = (grams & _UPPER) | np.arange(len(grams), dtype=np.uint64)
    wide, span = LENGTH - GRAM + 1, 1
    while 2 * span <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if wide > span:
        least = np.minimum(least[: span - wide], least[wide - span :])
    while 2 * length <= LENGTH:
        hashes = _joined(hashes, length)
        length *= 2
    if LENGTH > length:
        hashes = _joined(hashes, LENGTH - length)
    lead = (least & ~_UPPER).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, lead[1:] != lead[:-1]])
    strings = np.diff(np.r_[starts, len(lead)])
    inside = ((lead[starts] - starts) * LENGTH + strings).astype(np.uint64)
    around = scramble(hashes[starts] * _NEAR + hashes[starts + strings - 1] * _FAR + inside)
    return np.stack([grams[lead[starts]].view(np.int64), around.view(np.int64), starts, strings])


def text_marks(raw: np.ndarray) -> np.ndarray:
    """The marks of a text of any length, which is worked through in segments."""
    found = []
    for at in range(0, max(len(raw) - LENGTH + 1, 1), SEGMENT):
        part = marks(raw[at : at + SEGMENT + LENGTH - 1])
        part[2] += at
        found.append(part)
    return np.concatenate(found, axis=1)


def _key(doc_id: int | None, raw: bytes) -> bytes:
    """What identifies a row in every task: its id and text."""
    return hashlib.blake2b(raw, digest_size=16, key=b"%d" % doc_id if doc_id is not None else b"").digest()


def marked_texts(docs: DataFrame) -> DataFrame:
    """``key`` and ``marks`` of every row of ``docs`` that has any."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, found = [], []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                raw = (text.as_py() or "").encode()
                if len(raw) >= LENGTH:
                    keys.append(_key(doc_id.as_py(), raw))
                    found.append(text_marks(np.frombuffer(raw, np.uint8)))
            if keys:
                ends = np.cumsum([0] + [m.shape[1] for m in found]).astype(np.int32)
                gram, around, start, strings = np.concatenate(found, axis=1)
                parts = pa.StructArray.from_arrays(
                    [pa.array(gram), pa.array(around), pa.array(start), pa.array(strings.astype(np.int32))],
                    names=["gram", "around", "start", "strings"],
                )
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.ListArray.from_arrays(pa.array(ends), parts)], names=["key", "marks"])

    return docs.select("doc_id", "text").mapInArrow(mark, f"key binary, marks {_MARKS}")


def packed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, key, packed``: every row with its compressed text, to be moved between tasks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            raws = [(t.as_py() or "").encode() for t in batch.column(1)]
            keys = [_key(i.as_py(), raw) for i, raw in zip(batch.column(0), raws)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array([press.compress(r) for r in raws], pa.binary())],
                names=["doc_id", "key", "packed"],
            )

    return docs.select("doc_id", "text").mapInArrow(pack, "doc_id long, key binary, packed binary")


def refine(body: np.ndarray) -> np.ndarray:
    """A bucket number for every position of ``body``: equal exactly where the next ``LENGTH`` bytes are equal.

    Positions with fewer bytes left have numbers without a meaning.
    """
    padded = np.r_[body, np.zeros(FIRST_GRAM, np.uint8)]
    grams = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, FIRST_GRAM)[: len(body)]).view(np.uint64).ravel()
    _, bucket, size = np.unique(grams, return_inverse=True, return_counts=True)
    shared, length, last = np.flatnonzero(size[bucket] > 1), FIRST_GRAM, len(size)
    while length < LENGTH and len(shared):
        by = min(length, LENGTH - length)
        shared = shared[shared + by < len(body)]
        pointers = bucket[shared] * np.int64(last) + bucket[shared + by]
        _, finer, size = np.unique(pointers, return_inverse=True, return_counts=True)
        bucket[shared] = last + finer
        last += len(size)
        shared = shared[size[finer] > 1]
        length += by
    return bucket


def repeated_runs(members: pd.DataFrame) -> pd.DataFrame:
    """``row, low, high``: the runs of starts whose strings stand at several places of the given marks' bodies."""
    bodies = [np.frombuffer(b, np.uint8) for b in members["body"]]
    strings = members["strings"].to_numpy()
    first = np.cumsum([0] + [len(b) for b in bodies[:-1]])
    mark = np.repeat(np.arange(len(bodies)), strings)
    inside = np.arange(len(mark)) - np.repeat(np.cumsum(strings) - strings, strings)
    _, same, size = np.unique(refine(np.concatenate(bodies))[first[mark] + inside], return_inverse=True, return_counts=True)
    again = size[same] > 1
    opens = np.flatnonzero(again & np.r_[True, ~again[:-1] | (mark[1:] != mark[:-1])])
    closes = np.flatnonzero(again & np.r_[~again[1:] | (mark[1:] != mark[:-1]), True])
    start = members["start"].to_numpy()[mark[opens]]
    return pd.DataFrame({"row": members["row"].to_numpy()[mark[opens]], "low": start + inside[opens], "high": start + inside[closes]})


def compared_marks(bodies: DataFrame, crowd: int) -> DataFrame:
    """``row, low, high`` of the repeated strings in ``bodies``: marks (``gram, row, start, strings, body``) with different surroundings."""
    sizes = materialize(bodies.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowd), "crowded_grams")
    parts = F.lit(bodies.count() // TASK_MARKS + 1)
    few = bodies.join(sizes, "gram", "left_anti").groupBy(F.pmod(F.xxhash64("gram"), parts).alias("part"))
    runs = few.applyInPandas(repeated_runs, "row long, low long, high long")
    each = (
        bodies.join(sizes, "gram", "left_semi")
        .select("row", "start", "body", F.explode(F.sequence(F.lit(1), "strings")).alias("at"))
        .select("row", (F.col("start") + F.col("at") - 1).alias("low"), F.unhex(F.md5(F.substring("body", F.col("at"), F.lit(LENGTH)))).alias("same"))
    )
    again = materialize(each.groupBy("same").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("same"), "crowded_strings")
    return runs.union(each.join(again, "same").select("row", "low", F.col("low").alias("high")))


def cut_out(runs: DataFrame) -> DataFrame:
    """``key, runs`` from ``key, low, high``."""
    return runs.groupBy("key").agg(F.collect_set(F.struct("low", "high")).alias("runs"))


def joined_evenly(rows: DataFrame, sizes: DataFrame, on: list[str], crowd: int) -> DataFrame:
    """``rows`` joined with ``sizes``, which has one row per key and the number ``n`` of its ``rows``.

    Keys with more than ``crowd`` rows are few and go to every task, so that their rows are not gathered in one.
    """
    crowded = F.broadcast(sizes.where(F.col("n") > crowd))
    others = rows.join(crowded, on, "left_anti").join(sizes.where(F.col("n") <= crowd), on)
    return others.unionByName(rows.join(crowded, on))


def repeated_strings(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``key, runs``: for each row with repeated strings, from which to which start they lie."""
    texts = materialize(marked_texts(docs).withColumn("row", F.monotonically_increasing_id()), "text_marks")
    single = texts.select("row", F.inline("marks"))
    buckets = single.groupBy("gram").agg(
        F.count(F.lit(1)).alias("n"), (F.min("around") == F.max("around")).alias("alike")
    )
    shared = materialize(buckets.where("n > 1"), "shared_grams")
    members = materialize(joined_evenly(single, shared, ["gram"], crowd).drop("n"), "shared_marks")
    kinds = materialize(
        members.where("not alike").groupBy("gram", "around")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "start", "strings")).alias("one")),
        "kinds_of_marks",
    )
    equal = joined_evenly(members, kinds.where("n > 1").select("gram", "around", "n"), ["gram", "around"], crowd).drop("n")
    whole = members.where("alike").unionByName(equal).select(
        "row", F.col("start").alias("low"), (F.col("start") + F.col("strings") - 1).alias("high")
    )
    named = texts.select("row", "key")
    wanted = kinds.select("gram", "one.*").join(named, "row")
    wanted = wanted.groupBy("key").agg(F.collect_list(F.struct("gram", "row", "start", "strings")).alias("wanted"))
    bodies = materialize(bodies_of(packed_texts(docs).join(wanted, "key")), "mark_bodies")
    found = materialize(whole.union(compared_marks(bodies, crowd)), "repeated_runs")
    return cut_out(found.join(named, "row").select("key", "low", "high"))


def bodies_of(texts: DataFrame) -> DataFrame:
    """``gram, row, start, strings, body``: the bytes that each wanted mark of ``texts`` covers."""

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        for batch in batches:
            for packed, wanted in zip(batch.column(0), batch.column(1)):
                raw = press.decompress(packed.as_py())
                w = wanted.values.flatten()
                ends = zip(w[2].to_pylist(), w[3].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*w, pa.array([raw[s : s + n + LENGTH - 1] for s, n in ends], pa.binary())],
                    names=["gram", "row", "start", "strings", "body"],
                )

    return texts.select("packed", "wanted").mapInArrow(slices, "gram long, row long, start long, strings int, body binary")


def without_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs`` (``doc_id, text``).

    ``kept`` holds the UTF-8 bytes that are left, ``n_spans`` the number of unbroken stretches taken out.
    """
    use_small_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for packed, runs in zip(batch.column(1), batch.column(2)):
                raw = np.frombuffer(press.decompress(packed.as_py()), np.uint8)
                if runs.is_valid:
                    low, high = (c.to_numpy() for c in runs.values.flatten())
                    edge = np.zeros(len(raw) + 1, dtype=np.int32)
                    np.add.at(edge, low, 1)
                    np.add.at(edge, high + LENGTH, -1)
                    covered = np.cumsum(edge[:-1]) > 0
                    spans = int(np.diff(covered, prepend=False).astype(bool).sum() + covered[-1]) // 2
                    rows.append((len(raw), int(covered.sum()), spans, raw[~covered].tobytes()))
                else:
                    rows.append((len(raw), 0, 0, raw.tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = packed_texts(docs).join(repeated_strings(docs, crowd), "key", "left").select("doc_id", "packed", "runs")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much of every document repeats a passage found elsewhere, and a digest of what is left."""
    kept = without_repeats(read_table(spark, table_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
