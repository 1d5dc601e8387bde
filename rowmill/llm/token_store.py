"""Token-id store with a shared compression dictionary.

Short documents compress badly on their own. A zstandard dictionary trained on the
id arrays of a sample lets every document be compressed separately and still
small, so one document can be read without its neighbours.

A store is a folder with two Parquet tables. ``dictionary`` has one row: the
dictionary and its SHA-256. ``blocks`` has one row for up to ``BLOCK_DOCS``
documents in ascending id order: the compressed documents one after another in
``frames``, and as index the document ids, where each frame begins, how many ids it
holds and how many ids of the same part come before it. Every block names the
dictionary's hash, and readers refuse a dictionary with another.

The sample is at most about ``SAMPLE_DOCS`` documents of up to ``SAMPLE_CHARS``
characters, whatever the size of the corpus; it affects sizes only, never contents.
Null texts are empty documents. Documents without an id come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowmill.llm.tokens import text_encoder, tokenizer_path
from rowmill.session import fresh_dir
from rowmill.sources.tables import read_table

END_ID = 2
BLOCK_DOCS = 1024
BLOCK_BYTES = 4 * 1024 * 1024
SAMPLE_DOCS = 2000
SAMPLE_CHARS = 4000
DICTIONARY_BYTES = 64 * 1024

_BLOCKS = (
    "part int, dictionary string, doc_ids array<long>, offsets array<long>, counts array<long>, starts array<long>, "
    "frames binary"
)


def train_dictionary(docs: DataFrame, path: str) -> bytes:
    """A dictionary for the id arrays of short documents; empty when there are too few to train one."""
    total = docs.count()
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) < F.lit(int(2**31 * min(1.0, SAMPLE_DOCS / max(total, 1))))
    short = docs.where(chosen & (F.length("text") <= SAMPLE_CHARS)).select("text")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"ids": [text_encoder(path).encode(t) for t in batch["text"]]})

    samples = [bytes(r["ids"]) for r in short.mapInPandas(encode, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def write_store(docs: DataFrame, root: str, path: str, end_id: int = END_ID) -> None:
    """Encode every text of ``docs`` (``doc_id, text``) and write the store to the new folder ``root``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dictionary = train_dictionary(docs, path)
    name = hashlib.sha256(dictionary).hexdigest()
    docs.sparkSession.createDataFrame(
        [(name, bytearray(dictionary))], "sha256 string, dictionary binary"
    ).coalesce(1).write.parquet(f"{root}/dictionary")

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = text_encoder(path), TaskContext.get().partitionId()
        compressor = zstandard.ZstdCompressor(level=3, dict_data=_shared(dictionary))
        end, before = np.array([end_id], "<u4").tobytes(), 0
        ids, counts, starts, frames, size = [], [], [], [], 0

        def block() -> pd.DataFrame:
            offsets = np.cumsum([0, *map(len, frames)])[:-1].tolist()
            columns = [part, name, ids, offsets, counts, starts, b"".join(frames)]
            return pd.DataFrame([columns], columns=["part", "dictionary", "doc_ids", "offsets", "counts", "starts", "frames"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                data = encoder.encode(text) + end
                ids.append(None if doc_id is None else int(doc_id))
                counts.append(len(data) // 4)
                starts.append(before)
                frames.append(compressor.compress(data))
                before += counts[-1]
                size += len(frames[-1])
                if len(ids) >= BLOCK_DOCS or size >= BLOCK_BYTES:
                    yield block()
                    ids, counts, starts, frames, size = [], [], [], [], 0
        if ids:
            yield block()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # Ids travel as text: pandas would turn whole numbers beside nulls into floats, which do not hold every id.
    named = ordered.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    named.mapInPandas(blocks, _BLOCKS).write.option("compression", "none").parquet(f"{root}/blocks")


def read_store(spark: SparkSession, root: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id, start, ids`` of all documents, or of those in ``doc_ids`` only.

    ``start`` is the number of ids of all documents before; ``ids`` is binary.
    """
    name, dictionary = spark.read.parquet(f"{root}/dictionary").first()
    dictionary = bytes(dictionary)
    if hashlib.sha256(dictionary).hexdigest() != name:
        raise ValueError(f"the dictionary of {root} does not match its hash")
    wanted = None if doc_ids is None else set(map(str, doc_ids))
    blocks = spark.read.parquet(f"{root}/blocks")
    if wanted is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, sorted(set(doc_ids)))).cast("array<long>")))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = zstandard.ZstdDecompressor(dict_data=_shared(dictionary))
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.dictionary != name:
                    raise ValueError(f"a block was written with the dictionary {row.dictionary}, not {name}")
                ends = [*row.offsets[1:], len(row.frames)]
                found = [
                    (row.part, doc_id, start, reader.decompress(row.frames[begin:end]))
                    for doc_id, start, begin, end in zip(row.doc_ids, row.starts, row.offsets, ends)
                    if wanted is None or doc_id in wanted
                ]
                yield pd.DataFrame(found, columns=["part", "doc_id", "start", "ids"])

    totals = spark.read.parquet(f"{root}/blocks").groupBy("part").agg(
        F.max(F.element_at("starts", -1) + F.element_at("counts", -1)).alias("ids_in_part")
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("part", F.coalesce(F.sum("ids_in_part").over(earlier), F.lit(0)).alias("before"))
    named = blocks.withColumn("doc_ids", F.col("doc_ids").cast("array<string>"))
    documents = named.mapInPandas(unpack, "part int, doc_id string, start long, ids binary")
    # One row for each task that wrote the store.
    return documents.join(F.broadcast(parts), "part").select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.col("start") + F.col("before")).alias("start"), "ids"
    )


def store_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write all documents to a store and list what is read back: position, length and checksum."""
    root = fresh_dir(spark, "token_store")
    write_store(read_table(spark, table_dir, "documents"), root, tokenizer_path())
    return read_store(spark, root).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
