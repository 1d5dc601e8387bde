"""Quality rules: plain text statistics and robust multivariate outliers.

Every text is reduced to a few counts. Documents that are too short or that
mostly repeat themselves fail outright. The others are compared with their
peers, the documents of the same language and source: a minimum covariance
determinant (MCD) estimate gives the peers' centre and spread without being
pulled along by junk, and a document far from that centre in Mahalanobis
distance is rejected.

Peers may hold any share of the corpus, so they are dealt into blocks of about
``BLOCK_ROWS`` documents. Each block is estimated on its own, and the blocks'
estimates are averaged, so all documents count and no task holds more than a block.

Null texts count as empty. Null languages and sources form groups of their own.
Sources with fewer than ``LEAST_PEERS`` sound documents in a language are pooled. A pool of fewer than ``FEWEST`` is judged
by an estimate over the documents of all languages. Only a corpus of fewer than ``FEWEST`` sound documents has no estimate
at all; its documents pass. Repeated rows count each, and all of them pass or fail together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowmill.llm.hashing import SPACES, window_hashes, word_hashes
from rowmill.session import materialize
from rowmill.sources.tables import read_table

BLOCK_ROWS = 1000
LEAST_PEERS = 50
FEWEST = 14
EVERYONE = "[]"
MAX_DISTANCE = 7.0

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_MARKS = np.frombuffer(b"!?.,;:()[]{}\"'", np.uint8)
_SPACE_CODES = np.flatnonzero(SPACES)
_WHITE = " \t\n\x0b\x0c\r"

# Statistics per document that are compared, and the least spread assumed for
# each, so that a statistic that is nearly always zero does not reject everything else.
_FLOORS = np.array([0.25, 0.1, 0.12, 0.08, 0.12, 0.08])


def repeated_words(words: np.ndarray, width: int = 5) -> int:
    """Words that lie in a window of ``width`` words found at least twice in the text."""
    windows = window_hashes(words, width)
    ordered = np.sort(windows)
    if not (ordered[1:] == ordered[:-1]).any():
        return 0
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] > 1)
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    depth[starts] += 1
    depth[starts + width] -= 1
    return int((np.cumsum(depth) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one whole text."""
    text = text or ""
    raw = np.frombuffer(text.encode(), np.uint8)
    words = word_hashes(raw)
    bytes_of = np.bincount(raw, minlength=256)
    lines = [line for line in text.split("\n") if line.strip(_WHITE)]
    return (
        len(words),
        len(text) - int(bytes_of[_SPACE_CODES].sum()),
        int(bytes_of[_SYMBOLS].sum()),
        len(lines) - len(set(lines)),
        repeated_words(words),
        int(bytes_of[ord("A") : ord("Z") + 1].sum()),
        int(bytes_of[_MARKS].sum()),
    )


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def _counts(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([text_counts(t) for t in batch], columns=COUNTS)


def _statistics(counts: Column) -> list[Column]:
    """Mean word length and rates per word, drawn towards a usual text by 50 words so
    that short texts do not scatter; square roots even out the spread of the rates."""
    n = counts["n_words"] + F.lit(50.0)
    rate = lambda name: F.sqrt(counts[name] / n)
    return [
        (counts["word_chars"] + F.lit(250.0)) / n,
        rate("n_symbols"),
        rate("n_upper"),
        rate("n_marks"),
        rate("n_repeat_words"),
        rate("n_dup_lines"),
    ]


def _failed(counts: Column) -> Column:
    return (counts["n_words"] < 10) | (F.lit(100) * counts["n_repeat_words"] > F.lit(20) * counts["n_words"])


def mcd(x: np.ndarray, share: float = 0.5, tries: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance of the ``share`` of rows whose covariance has the least determinant.

    Starts from the rows nearest the medians and from ``tries`` small random
    subsets; each start is improved by keeping the nearest rows until they no
    longer change. With half of the rows, junk may be any smaller part of them. The covariance is scaled so that half the rows lie within
    the distance expected of normal data.
    """
    n, p = x.shape
    h = max(p + 1, int(np.ceil(share * n)))
    ridge = np.diag(_FLOORS**2)
    rng = np.random.default_rng(n)

    def distances(centre, cov):
        return np.einsum("ij,ij->i", (x - centre) @ np.linalg.inv(cov), x - centre)

    def estimate(rows):
        return rows.mean(axis=0), np.cov(rows, rowvar=False) + ridge

    middle = np.median(x, axis=0)
    spread = np.diag((1.4826 * np.median(np.abs(x - middle), axis=0)) ** 2) + ridge
    starts = [(middle, spread)] + [estimate(x[rng.choice(n, p + 1, replace=False)]) for _ in range(tries)]
    best = None
    for centre, cov in starts:
        chosen = None
        for _ in range(50):
            nearest = np.sort(np.argpartition(distances(centre, cov), h - 1)[:h])
            if chosen is not None and np.array_equal(nearest, chosen):
                break
            chosen = nearest
            centre, cov = estimate(x[chosen])
        size = np.linalg.slogdet(cov)[1]
        if best is None or size < best[0]:
            best = (size, centre, cov)
    _, centre, cov = best
    usual = p * (1 - 2 / (9 * p)) ** 3
    return centre, cov * max(1.0, np.median(distances(centre, cov)) / usual)


def _block_estimate(block: pd.DataFrame) -> pd.DataFrame:
    centre, cov = mcd(np.array(block["x"].tolist()))
    return pd.DataFrame({"pool": [block["pool"].iloc[0]], "model": [[*centre, *cov.ravel()]]})


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _whitened(models: pd.Series) -> pd.Series:
    """Centre, then the matrix that turns a deviation into independent unit deviations."""
    p = len(_FLOORS)

    def one(m):
        m = np.asarray(m)
        return [*m[:p], *np.linalg.inv(np.linalg.cholesky(m[p:].reshape(p, p))).ravel()]

    return models.map(one)


def _matched(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """``left`` with the other columns of ``right``, where null keys match each other."""
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    equal = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(renamed, equal, how).drop(*[f"_{k}" for k in keys])


def fit_peers(profiles: DataFrame) -> DataFrame:
    """``lang, source, model``: the robust centre and spread that judge each language and source.

    ``profiles`` is read several times, so pass a stored table.
    """
    p = len(_FLOORS)
    sound = profiles.where(~_failed(F.col("counts")))
    sizes = profiles.groupBy("lang", "source").agg(F.count_if(~_failed(F.col("counts"))).alias("n"))
    small = F.when(F.col("n") < LEAST_PEERS, F.col("n")).otherwise(0)
    in_language = sizes.groupBy("lang").agg(F.sum(small).alias("rest"))
    own = F.when(F.col("n") >= LEAST_PEERS, F.to_json(F.array("lang", "source"))).when(F.col("rest") >= FEWEST, F.to_json(F.array("lang")))
    pools = materialize(
        _matched(sizes, in_language, "lang").select("lang", "source", "n", F.coalesce(own, F.lit(EVERYONE)).alias("pool")), "quality_pools"
    )
    # Everyone is a member of the last pool, if any documents need it.
    needed = not pools.where(F.col("pool") == EVERYONE).isEmpty()
    member_of = F.array_distinct(F.array("pool", F.lit(EVERYONE))) if needed else F.array("pool")
    members = pools.select("lang", "source", "n", F.explode(member_of).alias("pool"))
    peers = materialize(members.groupBy("pool").agg(F.sum("n").alias("peers")).where(F.col("peers") >= FEWEST), "quality_peers")
    blocks = (
        _matched(sound, members.join(peers, "pool").drop("n"), "lang", "source")
        .select(
            "pool",
            F.pmod(F.col("row"), F.ceil(F.col("peers") / F.lit(BLOCK_ROWS))).alias("block"),
            F.array(*_statistics(F.col("counts"))).alias("x"),
        )
        .groupBy("pool", "block")
        .applyInPandas(_block_estimate, "pool string, model array<double>")
    )
    models = blocks.groupBy("pool").agg(F.array(*[F.avg(F.col("model")[i]) for i in range(p + p * p)]).alias("mean"))
    return materialize(pools.join(models, "pool").select("lang", "source", _whitened(F.col("mean")).alias("model")), "quality_models")


def judge(profiles: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``distance`` (null without an estimate) and ``kept``."""
    p = len(_FLOORS)
    x = F.col("x")
    model = F.col("model")
    off = [x[i] - model[i] for i in range(p)]
    squares = sum((sum(model[p + i * p + j] * off[j] for j in range(i + 1)) ** 2 for i in range(p)), F.lit(0.0))
    joined = _matched(profiles, models, "lang", "source", how="left").withColumn(
        "x", F.array(*_statistics(F.col("counts")))
    )
    return (
        joined.withColumn("base_failed", _failed(F.col("counts")))
        .withColumn("distance", F.sqrt(squares))
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= F.lit(MAX_DISTANCE), F.lit(True)))
        .drop("model", "x")
    )


def _stored_profiles(docs: DataFrame) -> DataFrame:
    """``row, doc_id, lang, source, counts`` and ``digest`` (a hash of the text) of every document; texts are counted once."""
    named = [F.col(c).cast("string").alias(c) for c in ("lang", "source")]
    counted = docs.select("doc_id", *named, F.xxhash64("text").alias("digest"), _counts(F.col("text")).alias("counts"))
    return materialize(counted.withColumn("row", F.monotonically_increasing_id()), "quality_profiles")


def keep_sound(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id, text, lang, source`` and any others) that pass, unchanged.

    The verdicts are joined back by id, text, language and source, so whole rows never pass through Python.
    """
    profiles = _stored_profiles(docs)
    judged = judge(profiles, fit_peers(profiles)).where(~F.col("kept"))
    keys = ["doc_id", "lang", "source", "digest"]
    rejected = materialize(judged.select(*[F.col(k).alias(f"_rejected_{k}") for k in keys]).distinct(), "rejected_documents")
    own = {k: docs[k].cast("string") for k in ("lang", "source")} | {"doc_id": docs["doc_id"], "digest": F.xxhash64(docs["text"])}
    return docs.join(rejected, [own[k].eqNullSafe(F.col(f"_rejected_{k}")) for k in keys], "left_anti")


def quality_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts and verdict for every document, to see what the rules would reject and why."""
    profiles = _stored_profiles(read_table(spark, table_dir, "documents"))
    counts = [F.col("counts")[c].alias(c) for c in COUNTS]
    return judge(profiles, fit_peers(profiles)).select("doc_id", *counts[:5], "base_failed", "kept", *counts[5:], "distance")
