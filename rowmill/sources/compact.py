"""Compaction: a folder of many small files rewritten as few large ones that still know every file.

The files are laid end to end in path order, and the whole is cut into packs of ``PACK_BYTES``. Each pack becomes one
Parquet file of pieces (``file``, ``piece``, ``content``), so a source file can be read, restored or listed from the packs
alone, byte for byte, whatever it holds. Where a pack begins is found from the listing, before any file is opened.
Files without content are not listed by Spark's readers and so not kept; a single file may have up to 2 GiB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.operators.ordering import with_running_total
from rowmill.session import materialize
from rowmill.sources.text import file_inventory, relative_path_of

PACK_BYTES = 16 * 1024 * 1024


def source_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file`` (path relative to ``folder``) and ``content`` of every file under ``folder``."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return found.select(relative_path_of(F.col("path"), folder).alias("file"), "content")


def compact_files(spark: SparkSession, folder: str, out: str, pack_bytes: int = PACK_BYTES) -> None:
    """Rewrite all files under ``folder`` as packs of ``pack_bytes`` of their bytes in ``out``, one file each."""
    listing = file_inventory(spark, folder).select(F.col("path").alias("file"), "length")
    begins = materialize(with_running_total(listing, [F.col("file")], "length", "begin"), "file_begins")
    total = begins.agg(F.max(F.col("begin") + F.col("length"))).first()[0] or 0
    size = F.lit(pack_bytes)
    first, last = F.floor(F.col("begin") / size), F.floor((F.col("begin") + F.col("length") - 1) / size)
    pack_start = F.col("pack") * size
    start = F.greatest(pack_start - F.col("begin"), F.lit(0))
    end = F.least(pack_start + size - F.col("begin"), F.col("length"))
    pieces = (
        source_files(spark, folder).join(begins, "file")
        .withColumn("pack", F.explode(F.sequence(first, last)))
        .select("pack", "file", start.alias("piece"), F.substring("content", (start + 1).cast("int"), (end - start).cast("int")).alias("content"))
    )
    packed = pieces.repartitionById(max(1, -(-total // pack_bytes)), F.col("pack").cast("int"))
    packed.sortWithinPartitions("file", "piece").drop("pack").write.parquet(out)


def _joined(pieces: Column) -> Column:
    """The contents of ``pieces`` in the order of their starts."""
    ordered = F.array_sort(pieces)
    return F.when(F.size(pieces) == 1, ordered[0]["content"]).otherwise(
        F.aggregate(ordered, F.lit(b""), lambda whole, piece: F.concat(whole, piece["content"]))
    )


def restored_files(spark: SparkSession, packs: str) -> DataFrame:
    """``file`` and ``content`` of every source file, from the packs alone."""
    pieces = spark.read.parquet(packs)
    return pieces.groupBy("file").agg(_joined(F.collect_list(F.struct("piece", "content"))).alias("content"))


def file_digests(files: DataFrame) -> DataFrame:
    """``file, lines`` (line feeds), ``bytes`` and ``digest`` (SHA-256) of files with ``content``."""
    text = F.col("content").cast("string")
    size = F.octet_length("content")
    return files.select(
        "file",
        (size - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))).cast("bigint").alias("lines"),
        size.cast("bigint").alias("bytes"),
        F.sha2("content", 256).alias("digest"),
    )


def check_restored(spark: SparkSession, folder: str, restored: DataFrame) -> None:
    """Raise an error if ``restored`` (``file, digest``) is not exactly what now lies in ``folder``."""
    now = file_digests(source_files(spark, folder)).select("file", F.col("digest").alias("source_digest"))
    wrong = restored.join(now, "file", "full").where(~F.col("digest").eqNullSafe(F.col("source_digest")))
    example = wrong.select("file").first()
    if example:
        raise ValueError(f"{example['file']} differs between {folder} and its packs")


def run_compaction(spark: SparkSession, folder: str, out: str, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Compact ``folder`` into ``out``, check every file against its source, and return
    ``file, lines, bytes, digest`` of the files as restored from the packs."""
    compact_files(spark, folder, out, pack_bytes)
    restored = materialize(file_digests(restored_files(spark, out)), "restored_files")
    check_restored(spark, folder, restored)
    return restored
