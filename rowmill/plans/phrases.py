"""Phrase search over the text corpus through a stored index of word places.

The index has a row for each word, file and stretch of ``STRETCH`` bytes of the file, with the offsets of the lines and the places in them where the word
stands, in order. The lists are stored as differences between neighbours, which take few bytes, and no list outgrows its stretch however common the word is.
Rows lie in ``SHELVES`` folders by a hash of the word and are sorted by word, so a search opens only the folders of its own words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowmill.operators.joins import broadcast_if_small
from rowmill.plans.corpus import corpus_lines
from rowmill.plans.patterns import words
from rowmill.session import fresh_dir, materialize

SHELVES = 64
STRETCH = 1 << 20
LEAST_WORDS, MOST_WORDS = 2, 4
PIECE = 4


def _shelf(word: str):
    return F.pmod(F.xxhash64(word), F.lit(SHELVES)).cast("int")


def write_word_index(lines: DataFrame, out: str) -> None:
    """Index every word of ``lines`` (``file_path, offset, line``) in ``out``."""
    placed = lines.select("file_path", "offset", F.posexplode(words("line")).alias("pos", "word"))
    lists = (
        placed.groupBy("word", "file_path", F.floor(F.col("offset") / STRETCH).alias("stretch"))
        .agg(F.array_sort(F.collect_list(F.struct("offset", (F.col("pos") + 1).alias("pos")))).alias("places"))
        .select(_shelf("word").alias("shelf"), "word", "file_path", F.col("places.offset").alias("offsets"), F.col("places.pos").alias("positions"))
    )
    writer = lists.repartitionByRange("shelf", "word", "file_path").sortWithinPartitions("shelf", "word", "file_path").write
    # The second Parquet format stores whole numbers as differences when it keeps no dictionary of them.
    writer = writer.option("parquet.writer.version", "PARQUET_2_0").option("parquet.enable.dictionary#offsets.list.element", "false")
    writer.partitionBy("shelf").parquet(out)


def word_places(spark: SparkSession, index: str, wanted: DataFrame) -> DataFrame:
    """``word, file_path, offset, pos`` of the ``wanted`` words (``word``, distinct), from their own shelves."""
    shelves = [r["shelf"] for r in wanted.select(_shelf("word").alias("shelf")).distinct().collect()]  # at most SHELVES
    rows = spark.read.parquet(index).where(F.col("shelf").isin(shelves)).join(wanted, "word", "left_semi")
    return rows.select("word", "file_path", F.inline(F.arrays_zip("offsets", "positions"))).toDF("word", "file_path", "offset", "pos")


def _pieces(phrases: DataFrame) -> DataFrame:
    """``phrase, n_pieces, nth, piece``: each phrase (``parts``) cut into pieces of up to ``PIECE`` words, with the number of words before each.

    A longer phrase ends with a whole piece too, which may overlap the one before it.
    """
    size = F.size("parts")
    last = F.greatest(size - PIECE, F.lit(0))
    starts = F.array_distinct(F.transform(F.sequence(F.lit(0), size - 1, F.lit(PIECE)), lambda i: F.least(i, last)))
    cut = phrases.where(size > 0).distinct().select("parts", F.size(starts).alias("n_pieces"), F.explode(starts).alias("nth"))
    piece = F.array_join(F.slice("parts", F.col("nth") + 1, F.lit(PIECE)), " ")
    return cut.select(F.array_join("parts", " ").alias("phrase"), "n_pieces", "nth", F.least(F.size("parts"), F.lit(PIECE)).alias("length"), piece.alias("piece"))


def find_phrases(spark: SparkSession, index: str, phrases: DataFrame) -> DataFrame:
    """``phrase, file_path, offset, pos``: every place where the words of a phrase (``parts``) follow each other in a line.

    The places of all wanted words are put back in line order, and the runs of words that this gives are looked up among the
    phrases. So the work grows with the places of the words and not with the number of phrases that share a word.
    """
    phrases = materialize(phrases.select("parts"), "phrases")
    pieces = materialize(_pieces(phrases), "phrase_pieces")
    lengths = [r["length"] for r in pieces.select("length").distinct().collect()] or [1]  # at most PIECE
    places = word_places(spark, index, phrases.select(F.explode("parts").alias("word")).distinct())
    in_line = Window.partitionBy("file_path", "offset").orderBy("pos")
    ahead = [F.struct("pos", "word"), *[F.lead(F.struct("pos", "word"), n).over(in_line) for n in range(1, max(lengths))]]
    following = places.select("file_path", "offset", "pos", *[step.alias(f"_{n}") for n, step in enumerate(ahead)])
    runs = [F.when(F.col(f"_{n - 1}.pos") == F.col("pos") + (n - 1), F.concat_ws(" ", *[f"_{i}.word" for i in range(n)])) for n in lengths]
    found = following.select(F.explode(F.array(*runs)).alias("piece"), "file_path", "offset", "pos")
    found = found.join(broadcast_if_small(pieces.select("piece").distinct()), "piece", "left_semi")
    if pieces.where("n_pieces > 1").isEmpty():
        return found.withColumnRenamed("piece", "phrase")
    # A phrase of several pieces stands where all of them agree on its start.
    starts = found.join(pieces, "piece").groupBy("phrase", "n_pieces", "file_path", "offset", (F.col("pos") - F.col("nth")).alias("pos"))
    return starts.agg(F.count(F.lit(1)).alias("n")).where("n = n_pieces").select("phrase", "file_path", "offset", "pos")


def short_line_phrases(lines: DataFrame) -> DataFrame:
    """``parts``: the distinct word sequences of all lines that have two to four words."""
    return lines.select(words("line").alias("parts")).where(F.size("parts").between(LEAST_WORDS, MOST_WORDS)).distinct()


def phrase_search(spark: SparkSession, table_dir: str) -> DataFrame:
    """Index the corpus and find every place of each short line's words, also within longer lines."""
    lines, index = corpus_lines(spark, table_dir), fresh_dir(spark, "word_index")
    write_word_index(lines, index)
    return find_phrases(spark, index, short_line_phrases(lines))


# --- DuckDB statement of the same result -------------------------------------

PHRASE_PLACES_SQL = f"""
WITH l AS (SELECT file_path, "offset", list_filter(string_split(line, ' '), lambda w: w <> '') AS p FROM corpus_lines),
q AS (SELECT DISTINCT array_to_string(p, ' ') AS phrase FROM l WHERE len(p) BETWEEN {LEAST_WORDS} AND {MOST_WORDS}),
s AS (SELECT file_path, "offset", p, unnest(range(1, len(p) + 1)) AS pos FROM l),
r AS (SELECT *, unnest(range({LEAST_WORDS}, {MOST_WORDS} + 1)) AS n FROM s)
SELECT phrase, file_path, "offset", pos::INTEGER AS pos FROM r JOIN q ON array_to_string(p[pos:pos + n - 1], ' ') = phrase
WHERE pos + n - 1 <= len(p)
"""
