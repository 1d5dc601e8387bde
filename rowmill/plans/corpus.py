"""Queries over the text corpus: tokens, word counts, per-file and document
frequencies, top words, sizes and sketches.

Tokens are the pieces of a line cut at single spaces, byte for byte: case,
punctuation, tabs and Unicode form are kept, and empty tokens are words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowmill.operators.ordering import top_k
from rowmill.operators.sketches import approx_distinct, frequent_items
from rowmill.operators.text import field_count, line_tokens, tokenize, word_count
from rowmill.session import materialize
from rowmill.sources.tables import read_table

TOP_WORDS = 20
KEYWORDS = 5
HEAVY_SHARE = 0.01


def corpus_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The corpus line table of ``table_dir`` (each line stored once)."""
    return read_table(spark, table_dir, "corpus_lines")


def corpus_line_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per token occurrence with its file, line offset and 1-based position."""
    return line_tokens(corpus_lines(spark, table_dir), keep=("file_path", "offset")).select(
        "file_path", "offset", "pos", "word"
    )


def corpus_word_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """``word, cnt`` over every line of the corpus."""
    return word_count(corpus_lines(spark, table_dir))


def word_count_per_file(spark: SparkSession, table_dir: str) -> DataFrame:
    """``file_path, word, cnt`` for every word occurring in a file."""
    return (
        tokenize(corpus_lines(spark, table_dir), keep=("file_path",))
        .groupBy("file_path", "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def word_document_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per word: files containing it and total occurrences.

    Counted per (word, file) first, so the distinct-file count is a plain
    count and a common word is combined in each task."""
    per_file = word_count_per_file(spark, table_dir)
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("cnt").alias("cnt"))


def top_words(spark: SparkSession, table_dir: str, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent non-empty words, ties by word in byte order."""
    counts = corpus_word_count(spark, table_dir).where(F.col("word") != "")
    return top_k(counts, k, [F.col("cnt").desc(), F.col("word").asc()]).select("rank", "word", "cnt")


def corpus_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Files, lines, empty lines, tokens and distinct words of the corpus, in one row.

    Line figures are summed per file and then over files, so the file count
    is a plain count; the distinct-word count is a scalar subquery over the
    word count, so no join is needed."""
    lines = corpus_lines(spark, table_dir)
    per_file = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line") == "").alias("empty_lines"),
        F.sum(field_count("line", " ").cast("bigint")).alias("tokens"),
    )
    distinct_words = word_count(lines).select(F.count(F.lit(1))).scalar()
    return per_file.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("empty_lines"), F.lit(0)).cast("bigint").alias("empty_lines"),
        F.coalesce(F.sum("tokens"), F.lit(0)).cast("bigint").alias("tokens"),
    ).select("files", "lines", "empty_lines", "tokens", distinct_words.alias("distinct_words"))


def approx_distinct_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++, 1% standard error)."""
    return tokenize(corpus_lines(spark, table_dir)).agg(approx_distinct("word").alias("distinct_words"))


def approx_heavy_words(spark: SparkSession, table_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts."""
    return frequent_items(corpus_word_count(spark, table_dir), "cnt", share).select("word", "cnt")


def file_keywords(spark: SparkSession, table_dir: str, k: int = KEYWORDS) -> DataFrame:
    """The ``k`` words that set each file apart: frequent in the file, rare in the other files.

    The counts and the file frequencies are stored before they are joined, so adaptive
    execution can split a word that stands in nearly every file."""
    files = corpus_lines(spark, table_dir).select(F.count_distinct("file_path")).scalar()
    counts = materialize(word_count_per_file(spark, table_dir).where("word != ''"), "words_per_file")
    spread = materialize(counts.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word_files")
    weight = F.round(F.col("cnt") * F.log(files / F.col("n")), 6)
    best = Window.partitionBy("file_path").orderBy(F.col("weight").desc(), F.col("word").asc())
    weighted = counts.join(spread, "word").withColumn("weight", weight)
    ranked = weighted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("file_path", "rank", "word", "cnt", "weight")


# --- DuckDB statements of the same results ----------------------------------

_FIELDS_SPACE = (
    "CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)

CORPUS_TOKENS_SQL = f"""
WITH tok AS (SELECT file_path, "offset", unnest(p) AS word, generate_subscripts(p, 1) AS pos
             FROM (SELECT file_path, "offset", {_FIELDS_SPACE} AS p FROM corpus_lines))
"""

LINE_TOKENS_SQL = CORPUS_TOKENS_SQL + 'SELECT file_path, "offset", pos::INTEGER AS pos, word FROM tok'

WORD_COUNT_SQL = CORPUS_TOKENS_SQL + "SELECT word, count(*) AS cnt FROM tok GROUP BY word"

WORD_COUNT_PER_FILE_SQL = CORPUS_TOKENS_SQL + "SELECT file_path, word, count(*) AS cnt FROM tok GROUP BY 1, 2"

DOCUMENT_FREQUENCY_SQL = CORPUS_TOKENS_SQL + """
SELECT word, count(DISTINCT file_path) AS files, count(*) AS cnt FROM tok GROUP BY word
"""

TOP_WORDS_SQL = CORPUS_TOKENS_SQL + f"""
SELECT rank::INTEGER AS rank, word, cnt FROM (
  SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word) AS rank
  FROM (SELECT word, count(*) AS cnt FROM tok WHERE word <> '' GROUP BY word)) WHERE rank <= {TOP_WORDS}
"""

FILE_KEYWORDS_SQL = CORPUS_TOKENS_SQL + f"""
, c AS (SELECT file_path, word, count(*) AS cnt FROM tok WHERE word <> '' GROUP BY 1, 2),
w AS (SELECT *, round(cnt * ln((SELECT count(DISTINCT file_path) FROM corpus_lines)
        / (count(*) OVER (PARTITION BY word))::DOUBLE), 6) AS weight FROM c)
SELECT file_path, rank::INTEGER AS rank, word, cnt, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY weight DESC, word) AS rank FROM w)
WHERE rank <= {KEYWORDS}
"""

CORPUS_SUMMARY_SQL =CORPUS_TOKENS_SQL + """
SELECT (SELECT count(DISTINCT file_path) FROM corpus_lines) AS files,
       (SELECT count(*) FROM corpus_lines) AS lines,
       (SELECT count(*) FROM corpus_lines WHERE line = '') AS empty_lines,
       (SELECT count(*) FROM tok) AS tokens,
       (SELECT count(DISTINCT word) FROM tok) AS distinct_words
"""

# Exact heavy words; the query must report each and stay within its bound of the counts.
HEAVY_WORDS_SQL = CORPUS_TOKENS_SQL + f"""
SELECT word, count(*) AS cnt FROM tok GROUP BY word
HAVING count(*) >= {HEAVY_SHARE} * (SELECT count(*) FROM tok)
"""

EXACT_DISTINCT_WORDS_SQL = CORPUS_TOKENS_SQL + "SELECT count(DISTINCT word) AS distinct_words FROM tok"
