"""Ranked lexical search: the best documents for each item of a query set, scored once for each distinct bag of words.

Documents are reduced to the terms that the items use. Documents with equal term
counts and an equal length factor then have equal scores for every item, so they form
a class (grouped by hash, verified on the whole bag) that is scored once. Each
item keeps its best classes, and only those are expanded into documents, by ascending id.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z. A term's weight falls with
the number of documents that hold it, its effect saturates with its count, and documents
longer than the average need more occurrences. All but the weight's logarithm is whole-number arithmetic, so scores and ties are exact.

Items with the same id are one item with the terms of all its rows. Items and documents that are null, empty or without terms are
never ranked. Rows with a repeated document id are ranked each; among equal scores a null id comes last.

Items are searched in slices of at most ``SLICE_BYTES`` of text, so what every task holds of them is bounded.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowmill.session import materialize
from rowmill.sources.tables import read_table

BEST = 10
SLICE_BYTES = 16 * 1024 * 1024
CELLS = 1 << 20

_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
_POSTING = np.dtype([("term", "<i4"), ("tf", "<i4")])


def terms(text: str | None) -> list[bytes]:
    """The terms of the whole text, in order."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def item_slices(items: DataFrame) -> DataFrame:
    """``items`` with ``slice``: rows of an item stay together, and a slice of several items holds at most ``SLICE_BYTES``."""
    sized = items.select("item_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    n = 1
    while True:
        sliced = sized.withColumn("slice", F.pmod(F.xxhash64("item_id"), F.lit(n)))
        per_item = sliced.groupBy("slice", "item_id").agg(F.sum("size").alias("size"))
        sizes = per_item.groupBy("slice").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("items"))
        if sizes.where((F.col("size") > SLICE_BYTES) & (F.col("items") > 1)).isEmpty():
            return sliced.drop("size")
        n *= 2


class Queries:
    """The items of one slice: their ids, the terms they use, and which items use each term."""

    def __init__(self, rows: list) -> None:
        found: dict[int | None, set[bytes]] = {}
        for row in rows:
            found.setdefault(row["item_id"], set()).update(terms(row["text"]))
        self.ids = list(found)
        self.number = {t: i for i, t in enumerate(sorted(set().union(*found.values())))}
        pairs = np.array(sorted((self.number[t], i) for i, ts in enumerate(found.values()) for t in ts), dtype=np.int64).reshape(-1, 2)
        self.items = pairs[:, 1]
        self.starts = np.searchsorted(pairs[:, 0], np.arange(len(self.number) + 1))


def bags(docs: DataFrame, queries) -> DataFrame:
    """``doc_id``, ``n`` (all terms with repeats) and ``bag`` (number and count of each term that the items use) of every row."""

    def bag(text: str | None) -> tuple[int, bytes]:
        number, counts = queries.value.number, Counter(words := terms(text))
        return len(words), np.array(sorted((number[t], counts[t]) for t in counts.keys() & number.keys()), _POSTING).tobytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [bag(t.as_py()) for t in batch.column(1)]
            sizes, counted = pa.array([n for n, _ in found], pa.int64()), pa.array([b for _, b in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, counted], names=["doc_id", "n", "bag"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, n long, bag binary")


def document_counts(classes: DataFrame, n_terms: int) -> np.ndarray:
    """For each term number how many documents hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            for bag, members in zip(batch.column(0), batch.column(1).to_pylist()):
                total[np.frombuffer(bag.as_buffer(), _POSTING)["term"]] += members
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": held, "df": total[held]})

    df = np.zeros(n_terms, dtype=np.int64)
    counted = classes.select("bag", "members").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df[counted["term"].to_numpy()] = counted["df"].to_numpy()
    return df


def class_scores(queries: Queries, weights: np.ndarray, found: list[np.ndarray], m: np.ndarray) -> np.ndarray:
    """The score of every class (rows) for every item (columns)."""
    scores = np.zeros((len(found), len(queries.ids)), dtype=np.int64)
    lengths = [len(b) for b in found]
    postings, row = np.concatenate(found), np.repeat(np.arange(len(found)), lengths)
    tf = postings["tf"].astype(np.int64)
    effect = weights[postings["term"]] * ((1_000_000_000 * tf) // (1000 * tf + 8 * m[row]))
    first = queries.starts[postings["term"]]
    users = queries.starts[postings["term"] + 1] - first
    place = np.arange(users.sum()) - np.repeat(np.cumsum(users) - users, users) + np.repeat(first, users)
    np.add.at(scores, (np.repeat(row, users), queries.items[place]), np.repeat(effect, users))
    return scores


def best_classes(classes: DataFrame, queries, weights, best: int) -> DataFrame:
    """``item, class, first, score``: the ``best`` classes of each task for each item, by score, then by least document id."""

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = queries.value
        n = len(q.ids)
        held = np.empty((4, 0), dtype=np.int64)
        rows = max(1, CELLS // max(1, n))
        for batch in batches:
            for part in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):
                ids, first, m = (part.column(c).to_numpy() for c in ("class", "first", "m"))
                scores = class_scores(q, weights.value, [np.frombuffer(b.as_buffer(), _POSTING) for b in part.column("bag")], m)
                row, item = np.nonzero(scores)
                held = np.hstack([held, np.stack([item, ids[row], first[row], scores[row, item]])])
                held = held[:, np.lexsort((held[2], -held[3], held[0]))]
                starts = np.searchsorted(held[0], np.arange(n))
                held = held[:, np.arange(held.shape[1]) - starts[held[0]] < best]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in held], names=["item", "class", "first", "score"])

    columns = classes.select("class", "first", "m", "bag")
    return columns.mapInArrow(top, "item long, class long, first long, score long")


def search_slice(docs: DataFrame, items: list, best: int) -> DataFrame:
    """``item_id, rank, doc_id, score`` for the given item rows."""
    spark = docs.sparkSession
    found = Queries(items)
    queries = spark.sparkContext.broadcast(found)
    counted = materialize(bags(docs, queries), "bags")
    n_docs, n_terms = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    m = F.expr(f"10 + (90 * n * {n_docs}L) div {max(n_terms, 1)}L")
    keyed = counted.where(F.octet_length("bag") > 0).select("doc_id", "bag", m.alias("m"))
    keyed = keyed.withColumn("hash", F.xxhash64("bag", "m"))
    last = F.lit(2**63 - 1)
    classes = materialize(
        keyed.groupBy("hash", "bag", "m")
        .agg(F.coalesce(F.min("doc_id"), last).alias("first"), F.count(F.lit(1)).alias("members"))
        .withColumn("class", F.monotonically_increasing_id()),
        "bag_classes",
    )
    df = document_counts(classes, len(found.number))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], dtype=np.int64)
    leading = Window.partitionBy("item").orderBy(F.col("score").desc(), "first")
    scored = best_classes(classes, queries, spark.sparkContext.broadcast(weights), best)
    chosen = materialize(scored.withColumn("place", F.row_number().over(leading)).where(F.col("place") <= best), "best_classes")
    # At most ``best`` classes for each item of the slice, so they may be sent to every task.
    few = F.broadcast(classes.join(F.broadcast(chosen.select("class").distinct()), "class").select("class", "hash", "bag", "m"))
    ascending = Window.partitionBy("class").orderBy(F.asc_nulls_last("doc_id"))
    members = keyed.join(few, ["hash", "bag", "m"]).select("class", "doc_id")
    members = materialize(members.withColumn("place", F.row_number().over(ascending)).where(F.col("place") <= best), "best_members")
    ranked = Window.partitionBy("item").orderBy(F.col("score").desc(), F.asc_nulls_last("doc_id"))
    names = F.broadcast(spark.createDataFrame(list(enumerate(found.ids)), "item long, item_id long"))
    return (
        chosen.select("item", "class", "score").join(members.select("class", "doc_id"), "class")
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= best)
        .join(names, "item").select("item_id", "rank", "doc_id", "score")
    )


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents (``doc_id, text``) for every item (``item_id, text``): ``item_id, rank, doc_id, score``.

    Only scores above zero are ranked, highest first and equal ones by ascending document id.
    """
    sliced = materialize(item_slices(items.select(F.col("item_id").cast("long").alias("item_id"), "text")), "item_slices")
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for (part,) in sliced.select("slice").distinct().collect():
        found = found.union(search_slice(docs, sliced.where(F.col("slice") == part).collect(), best))
    return found


def benchmark_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """The documents that fit each benchmark item best, to see which texts may give its answers away."""
    return search(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))
