"""Lookup joins of a fact table (orders) against a dimension (products).

All joins are left outer on exact key text and emit exactly one row per fact
row, because the dimension is first collapsed to one row per key. A fact row
without a match keeps a NULL name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest measured dimension size sent whole to every task.
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def shuffle_lookup_join(facts: DataFrame, dim: DataFrame, on: str = "pid") -> DataFrame:
    """Reduce-side join: both inputs are hash-partitioned on ``on`` and merged.

    For two large inputs. Adaptive execution splits a skewed fact partition
    and replicates the matching dimension partition.
    """
    return facts.join(dim.hint("shuffle_merge"), on, "left")


def measured_bytes(df: DataFrame) -> int:
    """Bytes of ``df`` as rows in memory, measured by one aggregation (strings by
    UTF-8 length, other values as 8 bytes, plus a fixed row overhead)."""
    parts = [F.lit(24)]
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + F.lit(8))
        else:
            parts.append(F.lit(8))
    size = parts[0]
    for p in parts[1:]:
        size = size + p
    total = df.select(F.sum(size.cast("long")).alias("b")).first()["b"]
    return int(total or 0)


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked to be sent whole to every task of a join, if it measures at most ``max_bytes``."""
    return F.broadcast(df) if measured_bytes(df) <= max_bytes else df


def broadcast_lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    on: str = "pid",
    max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Map-side join: the dimension is sent whole to every task and facts never move.

    The dimension's size is measured first; beyond ``max_bytes`` the join
    falls back to the shuffle join instead of risking executor memory.
    """
    if measured_bytes(dim) <= max_bytes:
        return facts.join(F.broadcast(dim), on, "left")
    return shuffle_lookup_join(facts, dim, on)


def hot_keys(facts: DataFrame, on: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all fact rows.

    At most ``1 / min_share`` keys qualify, so the result has a proven size
    bound and may be broadcast.
    """
    counts = facts.groupBy(on).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return counts.where(F.col("_n") >= total * F.lit(min_share)).select(on)


def salt_hot_keys(
    facts: DataFrame,
    dim: DataFrame,
    on: str = "pid",
    salt_col: str = "id",
    salts: int = 32,
    min_share: float = 0.01,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides: keys with at least ``min_share`` of the facts get a
    salt from a hash of ``salt_col`` in ``0..salts-1``, and their dimension row is
    copied once per salt; every other key keeps salt 0 and one dimension row."""
    hot = F.broadcast(hot_keys(facts, on, min_share).withColumn("_hot", F.lit(True)))
    salted_facts = (
        facts.join(hot, on, "left")
        .withColumn(
            "_salt",
            F.when(F.col("_hot"), F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts))).otherwise(F.lit(0)).cast("int"),
        )
        .drop("_hot")
    )
    salted_dim = (
        dim.join(hot, on, "left")
        .withColumn(
            "_salt",
            F.explode(
                F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
            ),
        )
        .drop("_hot")
    )
    return salted_facts, salted_dim


def skew_aware_lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    on: str = "pid",
    salt_col: str = "id",
    salts: int = 32,
    min_share: float = 0.01,
) -> DataFrame:
    """Shuffle join that spreads every hot key over ``salts`` tasks.

    Keys with at least ``min_share`` of the facts are salted by a hash of
    ``salt_col``; their single dimension row is copied once per salt, so a key
    holding a third of all orders is joined by ``salts`` tasks instead of one.
    Other keys keep salt 0 and are joined as usual.
    """
    salted_facts, salted_dim = salt_hot_keys(facts, dim, on, salt_col, salts, min_share)
    return salted_facts.join(salted_dim.hint("shuffle_merge"), [on, "_salt"], "left").drop("_salt")
