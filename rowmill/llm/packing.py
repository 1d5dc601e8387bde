"""Packing documents into training sequences by non-negative least squares.

Documents become token ids with an end mark and are cut into pieces of at most a
window. The pieces' lengths are counted in a histogram of a few hundred classes.
Combinations of up to three classes that fill a window are enumerated, and
non-negative least squares finds how often to repeat each so that together they
use up the histogram. The repeats are rounded down, and what is left is packed
greedily, longest pieces first.

The plan depends on the histogram alone, whose size does not grow with the data.
Every piece then finds its sequence from its class and its rank within the class,
so the pieces are packed in parallel.

Null texts are empty documents of one end mark. Repeated documents are packed each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowmill.llm.tokens import text_encoder, tokenizer_path
from rowmill.session import materialize
from rowmill.sources.tables import read_table

WINDOW = 2048
END_ID = 1
GRAIN = 8
EXACT = 64


def length_class(length: np.ndarray | int) -> np.ndarray | int:
    """Lengths up to ``EXACT`` are classes of their own, longer ones are rounded up to ``GRAIN``."""
    return np.where(np.asarray(length) <= EXACT, length, -(-np.asarray(length) // GRAIN) * GRAIN)


def fillings(classes: list[int], window: int) -> list[tuple[int, ...]]:
    """Every combination of up to three classes that adds up to the window."""
    present = set(classes)
    found = [(window,)] if window in present else []
    for a in sorted(present, reverse=True):
        if a <= window - a and window - a in present:
            found.append((window - a, a))
        for b in sorted(present):
            c = window - a - b
            if a <= b <= c and c in present:
                found.append((c, b, a))
    return found


def least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` with the least ``|a x - b|``, by the active set method."""
    n = a.shape[1]
    x, free = np.zeros(n), np.zeros(n, dtype=bool)
    for _ in range(3 * n):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        if gain.max(initial=-np.inf) <= 1e-9 * max(1.0, np.abs(b).max(initial=0.0)):
            break
        free[gain.argmax()] = True
        while True:
            best = np.zeros(n)
            best[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (best <= 0)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - best[low], 1e-300))
            x = x + step * (best - x)
            free &= x > 1e-12
            x[~free] = 0
        x = best
    return x


def plan_packs(histogram: dict[int, int], window: int = WINDOW) -> list[tuple[dict[int, int], int]]:
    """Packs as (pieces of each class, number of sequences) that use up the histogram."""
    left = {c: n for c, n in histogram.items() if n}
    packs = []
    combinations = fillings(list(left), window)
    if combinations:
        row = {c: i for i, c in enumerate(left)}
        matrix = np.zeros((len(left), len(combinations)))
        for j, combination in enumerate(combinations):
            for c in combination:
                matrix[row[c], j] += 1
        repeats = least_squares(matrix, np.array(list(left.values()), dtype=float))
        for j in np.argsort(-repeats, kind="stable"):
            used = {c: combinations[j].count(c) for c in combinations[j]}
            times = min(int(repeats[j] + 1e-6), *(left[c] // k for c, k in used.items()))
            if times > 0:
                packs.append((used, times))
                for c, k in used.items():
                    left[c] -= k * times
    while left := {c: n for c, n in left.items() if n}:
        room, used = window, {}
        for c in sorted(left, reverse=True):
            if k := min(left[c], room // c):
                used[c] = k
                room -= k * c
        times = min(left[c] // k for c, k in used.items())
        packs.append((used, times))
        for c, k in used.items():
            left[c] -= k * times
    return packs


class Places:
    """Finds the sequence of a piece from its class and its rank within the class."""

    def __init__(self, packs: list[tuple[dict[int, int], int]]) -> None:
        runs: dict[int, list[tuple[int, int, int, int]]] = {}
        taken: dict[int, int] = {}
        first = 0
        for used, times in packs:
            order = 0
            for c, k in used.items():
                runs.setdefault(c, []).append((taken.get(c, 0), first, k, order))
                taken[c] = taken.get(c, 0) + k * times
                order += k
            first += times
        self.runs = {c: np.array(r, dtype=np.int64).T for c, r in runs.items()}

    def find(self, classes: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence, and order within the sequence."""
        sequence, order = np.empty(len(ranks), np.int64), np.empty(len(ranks), np.int64)
        for c in np.unique(classes):
            at = classes == c
            begins, first, k, before = self.runs[int(c)]
            run = np.searchsorted(begins, ranks[at], side="right") - 1
            nth = ranks[at] - begins[run]
            sequence[at] = first[run] + nth // k[run]
            order[at] = before[run] + nth % k[run]
        return sequence, order


def token_pieces(docs: DataFrame, path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """The stored pieces of all documents, each with its class and its rank among the task's pieces of that class."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, seen = text_encoder(path), TaskContext.get().partitionId(), np.zeros(window + GRAIN, np.int64)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + end
                n = len(ids) // 4
                for start in range(0, n, window):
                    length = min(window, n - start)
                    kind = int(length_class(length)) if length < window else window
                    rows.append((doc_id, start, length, n, ids[4 * start : 4 * (start + length)], kind, part, seen[kind]))
                    seen[kind] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids", "class", "part", "nth"])

    # Ids travel as text: pandas would turn whole numbers beside nulls into floats, which do not hold every id.
    named = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    schema = "doc_id string, start long, length long, doc_tokens long, ids binary, class int, part int, nth long"
    return materialize(
        named.mapInPandas(cut, schema).withColumn("doc_id", F.col("doc_id").cast(dict(docs.dtypes)["doc_id"])), "token_pieces"
    )


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id``, counted from 0, and ``offset``, the ids before the piece in its sequence."""
    counts = materialize(pieces.groupBy("part", "class").agg(F.count(F.lit(1)).alias("n")), "piece_counts")
    histogram = {r["class"]: r["n"] for r in counts.groupBy("class").agg(F.sum("n").alias("n")).collect()}
    places = Places(plan_packs(histogram, window))

    @F.pandas_udf(T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("nth", T.LongType())]))
    def place(classes: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        sequence, order = places.find(classes.to_numpy(), ranks.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "nth": order})

    earlier = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "class", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(starts, ["part", "class"]).withColumn("place", place(F.col("class"), F.col("before") + F.col("nth")))
    within = Window.partitionBy("sequence_id").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.select(
            *[c for c in pieces.columns if c not in ("part", "class", "nth")],
            F.col("place.sequence_id").alias("sequence_id"),
            F.col("place.nth").alias("order"),
        )
        .withColumn("offset", F.coalesce(F.sum("length").over(within), F.lit(0)))
        .drop("order")
    )


def pack_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` as packed pieces with their token ids (``ids``: little-endian unsigned 32-bit)."""
    return pack(token_pieces(docs, path or tokenizer_path()))


def packing_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, table_dir, "documents"), tokenizer_path())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
