"""Neighbouring words that occur together more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowmill.session import materialize
from rowmill.sources.tables import read_table

LEAST_COUNT = 5
BLOCK_BYTES = 1 << 20


def neighbouring_words(lines: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``first_word, second_word`` for every word of a file and the next one, also across line ends.

    ``lines`` has ``file_path, offset, line``. A file is read in blocks, so a large
    one is spread over many tasks; only the outer words of its blocks meet in one place.
    """
    words = F.filter(F.split("line", " "), lambda w: w != "")
    block = F.floor(F.col("offset") / F.lit(block_bytes)).alias("block")
    filled = lines.select("file_path", "offset", block, words.alias("words")).where(F.size("words") > 0)
    before = F.lag(F.element_at("words", -1)).over(Window.partitionBy("file_path", "block").orderBy("offset"))
    run = F.when(before.isNull(), F.col("words")).otherwise(F.concat(F.array(before), F.col("words")))
    pair = lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word"))
    inner = filled.select(run.alias("run")).select(
        F.inline(F.zip_with(F.slice("run", 1, F.size("run") - 1), F.slice("run", 2, F.size("run")), pair))
    )
    edges = filled.groupBy("file_path", "block").agg(
        F.min_by(F.element_at("words", 1), "offset").alias("second_word"), F.max_by(F.element_at("words", -1), "offset").alias("end")
    )
    joints = edges.select(F.lag("end").over(Window.partitionBy("file_path").orderBy("block")).alias("first_word"), "second_word")
    return inner.union(joints.where("first_word is not null"))


def collocations(lines: DataFrame, least: int = LEAST_COUNT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``first_word, second_word, cnt, score`` of the pairs that occur at least ``least`` times.

    ``score`` is the pointwise mutual information: the logarithm of how many times more often the
    words stand together than they would if every word chose its neighbour by chance.
    """
    pairs = materialize(
        neighbouring_words(lines, block_bytes).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("cnt")), "word_pairs"
    )
    total = pairs.agg(F.sum("cnt")).first()[0] or 0
    leading = pairs.groupBy("first_word").agg(F.sum("cnt").cast("double").alias("a"))
    following = pairs.groupBy("second_word").agg(F.sum("cnt").cast("double").alias("b"))
    score = F.log(F.col("cnt") * F.lit(float(total)) / (F.col("a") * F.col("b")))
    return (
        pairs.where(F.col("cnt") >= least)
        .join(leading, "first_word")
        .join(following, "second_word")
        .select("first_word", "second_word", "cnt", score.alias("score"))
    )


def word_collocations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Frequent pairs of neighbouring words in the text files, with their strength of association."""
    return collocations(read_table(spark, table_dir, "corpus_lines"))
