"""Patterns in access lines: the templates that lines follow, and the hosts that turn up in them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.operators.joins import broadcast_if_small
from rowmill.operators.traffic import parse_traffic
from rowmill.plans.access import distinct_access
from rowmill.plans.traffic import TRAFFIC_LINES_SQL, traffic_log
from rowmill.session import materialize

LEAST_LINES = 10
LEAST_PERCENT = 5
RUN = 6
SPOT_BITS = 23


def words(line: Column | str) -> Column:
    """The non-empty parts of a line between spaces."""
    return F.filter(F.split(line, " ", -1), lambda word: word != "")


def line_templates(lines: DataFrame, least_lines: int = LEAST_LINES, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``template, words, lines``: the shapes of ``lines`` (``line``), each changing word written as ``*``.

    A word is fixed where at least ``least_lines`` lines, and ``least_percent`` percent of those with as many words, have it at
    the same place. So a place has at most ``100 / least_percent`` fixed words, and the table of them that is joined to the lines has one
    row for each number of words that occurs. It is stored before the join, so adaptive execution can split a width that most lines have.
    """
    split = materialize(lines.select(words("line").alias("parts")).withColumn("words", F.size("parts")), "line_words")
    widths = split.groupBy("words").agg(F.count(F.lit(1)).alias("total"))
    counted = split.select("words", F.posexplode("parts").alias("place", "word")).groupBy("words", "place", "word").agg(F.count(F.lit(1)).alias("n"))
    common = counted.where(F.col("n") >= least_lines).join(widths, "words").where(F.col("n") * 100 >= F.col("total") * least_percent)
    places = common.groupBy("words", "place").agg(F.collect_list("word").alias("fixed"))
    by_width = places.groupBy("words").agg(F.map_from_entries(F.collect_list(F.struct("place", "fixed"))).alias("found"))
    every = F.transform(F.sequence(F.lit(0), F.col("words") - 1), lambda i: F.coalesce(F.col("found")[i], F.array().cast("array<string>")))
    fixed = materialize(by_width.select("words", every.alias("fixed")), "fixed_words")
    shape = F.zip_with("parts", "fixed", lambda word, known: F.when(F.array_contains(known, word), word).otherwise("*"))
    # Without any fixed word for its width, a line keeps only its number of words.
    template = F.when(F.col("fixed").isNotNull(), shape).otherwise(F.transform("parts", lambda word: F.lit("*")))
    shaped = split.join(fixed, "words", "left").select(F.array_join(template, " ").alias("template"), "words")
    return shaped.groupBy("template", "words").agg(F.count(F.lit(1)).alias("lines"))


def access_templates(spark: SparkSession, table_dir: str) -> DataFrame:
    """The recurring shapes of access log lines and how many lines have each."""
    return line_templates(distinct_access(spark, table_dir))


def _spots(codes: np.ndarray) -> np.ndarray:
    """A place among ``2 ** SPOT_BITS`` for each code of a run."""
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SPOT_BITS)


def byte_runs(texts: pa.Array, lengths: list[int], known: np.ndarray | None = None) -> pa.Array:
    """For every text the codes of its different runs of ``lengths`` bytes (7 at most). A code holds the bytes and their number.

    With ``known``, one bit for each spot, only runs with a set bit are listed: all that were noted there, and a few others.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0] : starts[-1]]
    starts = starts - starts[0]
    code, rows, codes = np.zeros(len(raw), np.uint64), [], []
    for n in range(1, max(lengths, default=0) + 1):
        code = code[: max(0, len(raw) - n + 1)] | (raw[n - 1 :].astype(np.uint64) << np.uint64(8 * (n - 1)))
        if n in lengths:
            tagged = code | np.uint64(n << 56)
            if known is None:
                at = np.arange(len(tagged))
            else:
                spots = _spots(tagged)
                at = np.flatnonzero((known[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8)) & 1)
            row = np.searchsorted(starts, at, side="right") - 1
            inside = at + n <= starts[row + 1]
            rows.append(row[inside])
            codes.append(tagged[at[inside]])
    row, code = (np.concatenate(x) if x else np.empty(0, t) for x, t in ((rows, np.int64), (codes, np.uint64)))
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    new = np.r_[True, (row[1:] != row[:-1]) | (code[1:] != code[:-1])][: len(row)]
    ends = np.cumsum(np.bincount(row[new], minlength=len(texts)))
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(code[new].view(np.int64)))


def runs_in_lines(lines: DataFrame, parts: DataFrame, lengths: list[int]) -> DataFrame:
    """``line, part``: the runs of every line that are among ``parts`` (``part``), and a few others. Tasks get one bit for each spot."""
    spot = F.arrow_udf(lambda codes: pa.array(_spots(codes.to_numpy(zero_copy_only=False).view(np.uint64)).astype(np.int32)), "int")
    taken = parts.select(spot("part").alias("spot")).distinct().toArrow()["spot"].to_numpy()  # at most 2 ** SPOT_BITS
    bits = np.zeros(1 << SPOT_BITS, np.uint8)
    bits[taken] = 1
    known = lines.sparkSession.sparkContext.broadcast(np.packbits(bits, bitorder="little"))
    runs = F.arrow_udf(lambda texts: byte_runs(texts, lengths, known.value), "array<long>")
    return lines.select("line", F.explode(runs("line")).alias("part"))


def literal_matches(lines: DataFrame, literals: DataFrame, run: int = RUN) -> DataFrame:
    """``literal, lines``: in how many of ``lines`` (``line``) each of ``literals`` (``literal``, distinct and not empty) stands.

    Every literal is looked up by one of its runs of ``run`` bytes (7 at most), the one that the fewest lines have, or by all of it when
    it is shorter. Lines that have this run are then searched for the whole literal. Lines and literals are never paired otherwise.
    """
    sized = materialize(literals.withColumn("length", F.least(F.octet_length("literal"), F.lit(run))), "literals")
    lengths = [r["length"] for r in sized.select("length").distinct().collect()]  # at most ``run`` of them
    own = F.arrow_udf(lambda texts: byte_runs(texts, lengths), "array<long>")
    runs_of = materialize(sized.select("literal", "length", F.explode(own("literal")).alias("part")).where(F.shiftright("part", 56) == F.col("length")), "literal_runs")
    spread = runs_in_lines(lines, runs_of.select("part"), lengths).groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    rarity = runs_of.join(spread, "part", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    keys = materialize(rarity.groupBy("literal").agg(F.min(F.struct("n", "part"))["part"].alias("part")), "literal_keys")
    near = runs_in_lines(lines, keys.select("part"), lengths).join(broadcast_if_small(keys), "part")
    hits = near.where(F.contains("line", "literal")).groupBy("literal").agg(F.count(F.lit(1)).alias("lines"))
    return sized.join(hits, "literal", "left").select("literal", F.coalesce("lines", F.lit(0)).alias("lines"))


def hosts_in_access_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every host that phones visited, and how many lines of the web access log mention it."""
    hosts = parse_traffic(traffic_log(spark, table_dir)).where("host != ''").select(F.col("host").alias("literal")).distinct()
    lines = materialize(distinct_access(spark, table_dir), "distinct_access_lines")
    return literal_matches(lines, hosts).withColumnRenamed("literal", "host")


# --- DuckDB statements of the same results ----------------------------------

TEMPLATES_SQL = f"""
WITH d AS (SELECT DISTINCT file_name, "offset", line FROM access_log),
l AS (SELECT row_number() OVER () AS id, list_filter(string_split(line, ' '), lambda w: w <> '') AS p FROM d),
t AS (SELECT id, len(p) AS words, unnest(p) AS word, generate_subscripts(p, 1) AS place FROM l),
c AS (SELECT *, count(*) OVER (PARTITION BY words, place, word) AS n, count(*) OVER (PARTITION BY words, place) AS total FROM t),
s AS (SELECT id, string_agg(CASE WHEN n >= {LEAST_LINES} AND n * 100 >= total * {LEAST_PERCENT} THEN word ELSE '*' END, ' ' ORDER BY place) AS template
      FROM c GROUP BY id)
SELECT coalesce(template, '') AS template, len(p)::INTEGER AS words, count(*) AS lines FROM l LEFT JOIN s USING (id) GROUP BY 1, 2
"""

HOSTS_IN_LINES_SQL = TRAFFIC_LINES_SQL + """
, h AS (SELECT DISTINCT host FROM ok WHERE host <> ''), a AS (SELECT DISTINCT file_name, "offset", line FROM access_log)
SELECT host, count(line) AS lines FROM h LEFT JOIN a ON contains(line, host) GROUP BY host
"""
