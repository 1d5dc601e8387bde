"""Sharding over fixed virtual slots.

A record's key is hashed into one of ``SLOTS`` virtual slots, for good. Shards
own slots, not records: a small stored table maps each slot to its shard. The
bytes per slot are summed over all records, and the map is edited, slot by
slot, until the shards hold nearly the same number of bytes. Every edit is
stored as a new version, so readers can stay on the version they began with, and
only the records of moved slots change their place.

The map has one row for each slot whatever the size of the data, so it is
edited on the driver and broadcast.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowmill.session import fresh_dir, materialize
from rowmill.sources.tables import read_table

SLOTS = 4096


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    """The fixed slot of a key; a null key has a slot like any other."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def edit_map(
    current: Mapping[int, int], loads: Mapping[int, int], shards: int, slots: int = SLOTS, tolerance: float = 0.001
) -> dict[int, int]:
    """A slot-to-shard map with nearly equal loads, moving few slots of ``current``.

    Slots without a shard, or with one that is gone, go to the lightest shard,
    heaviest slot first. Then slots move from the heaviest to the lightest shard
    while that narrows a gap of more than ``tolerance`` of the mean load.
    """
    owned: dict[int, set[int]] = {s: set() for s in range(shards)}
    for slot, shard in current.items():
        if shard in owned:
            owned[shard].add(slot)
    load = {s: sum(loads.get(x, 0) for x in own) for s, own in owned.items()}
    placed = set().union(*owned.values())
    lightest = [(load[s], len(owned[s]), s) for s in owned]
    heapq.heapify(lightest)
    for slot in sorted(set(range(slots)) - placed, key=lambda x: (-loads.get(x, 0), x)):
        size, count, shard = heapq.heappop(lightest)
        owned[shard].add(slot)
        load[shard] = size + loads.get(slot, 0)
        heapq.heappush(lightest, (load[shard], count + 1, shard))
    mean = sum(load.values()) / shards
    while True:
        high, low = max(load, key=load.get), min(load, key=load.get)
        gap = load[high] - load[low]
        movable = [x for x in owned[high] if 0 < loads.get(x, 0) < gap]
        if gap <= tolerance * mean or not movable:
            break
        slot = min(movable, key=lambda x: (abs(gap / 2 - loads[x]), x))
        owned[high].remove(slot)
        owned[low].add(slot)
        load[high] -= loads[slot]
        load[low] += loads[slot]
    return {slot: shard for shard, own in owned.items() for slot in own}


def latest_version(spark: SparkSession, root: str) -> int:
    return spark.read.parquet(root).agg(F.max("version")).first()[0]


def read_map(spark: SparkSession, root: str, version: int) -> DataFrame:
    """``slot, shard`` of one stored version."""
    return spark.read.parquet(root).where(F.col("version") == version).select("slot", "shard")


def store_map(spark: SparkSession, root: str, version: int, mapping: Mapping[int, int]) -> None:
    """Add a version; earlier ones stay as they are."""
    rows = spark.createDataFrame(sorted(mapping.items()), "slot int, shard int")
    rows.coalesce(1).write.mode("error").parquet(f"{root}/version={version}")


def rebalance(spark: SparkSession, root: str, records: DataFrame, shards: int) -> int:
    """Store and return the next version of the map, fitted to the ``size`` per ``virtual`` slot of ``records``."""
    version = latest_version(spark, root)
    current = {r["slot"]: r["shard"] for r in read_map(spark, root, version).collect()}
    store_map(spark, root, version + 1, edit_map(current, slot_loads(records), shards))
    return version + 1


def slot_loads(records: DataFrame) -> dict[int, int]:
    """Bytes per slot: at most ``SLOTS`` rows reach the driver."""
    return {r["virtual"]: r["bytes"] for r in records.groupBy("virtual").agg(F.sum("size").alias("bytes")).collect()}


def place(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place within its shard, counted from 0 without gaps.

    Records are numbered within their virtual slot, and slots follow one another
    within the shard, so no task holds a whole shard.
    """
    counts = records.groupBy("virtual").agg(F.count(F.lit(1)).alias("n"))
    mapped = slot_map.withColumnRenamed("slot", "virtual").join(counts, "virtual", "left")
    before = Window.partitionBy("shard").orderBy("virtual").rowsBetween(Window.unboundedPreceding, -1)
    starts = mapped.select("virtual", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("virtual").orderBy(*[c for c in records.columns if c != "virtual"])
    return (
        records.withColumn("nth", F.row_number().over(within) - 1)
        .join(F.broadcast(starts), "virtual")
        .withColumn("slot", (F.col("start") + F.col("nth")).cast("long"))
        .drop("nth", "start")
    )


def shard_documents(spark: SparkSession, table_dir: str, shards: int = 8) -> DataFrame:
    """The shard of every document, so that all shards hold nearly the same number of bytes.

    A document counts its UTF-8 bytes plus one; a null text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = materialize(
        read_table(spark, table_dir, "documents").select(
            "doc_id",
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            virtual_slot(F.col("doc_id")).alias("virtual"),
        ),
        "slot_records",
    )
    root = fresh_dir(spark, "slot_map")
    # The first version deals the slots out evenly; the second moves slots until the bytes are even.
    store_map(spark, root, 1, {slot: slot % shards for slot in range(SLOTS)})
    return place(records, read_map(spark, root, rebalance(spark, root, records, shards))).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual",
    )
