"""Stored versions of the slot map."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowmill.llm import sharding


def test_rebalancing_moves_only_records_of_edited_slots(spark, work_dir):
    sizes = F.when(F.col("id") % 50 == 0, 900).otherwise(F.col("id") % 7 + 1).cast("long")
    records = spark.range(20_000).select("id", sizes.alias("size"), sharding.virtual_slot(F.col("id")).alias("virtual"))
    root = f"{work_dir}/slot_versions"
    sharding.store_map(spark, root, 1, {slot: slot % 4 for slot in range(sharding.SLOTS)})
    assert sharding.rebalance(spark, root, records, 5) == sharding.latest_version(spark, root) == 2
    old, new = ({r[0]: r[1] for r in sharding.read_map(spark, root, v).collect()} for v in (1, 2))
    assert old == {slot: slot % 4 for slot in range(sharding.SLOTS)}
    places = [{r["id"]: r for r in sharding.place(records, sharding.read_map(spark, root, v)).collect()} for v in (1, 2)]
    assert all((places[0][i]["shard"] != r["shard"]) == (old[r["virtual"]] != new[r["virtual"]]) for i, r in places[1].items())
    held = [[r for r in places[1].values() if r["shard"] == s] for s in range(5)]
    assert all(sorted(r["slot"] for r in shard) == list(range(len(shard))) for shard in held)
    loads = [sum(r["size"] for r in shard) for shard in held]
    assert max(loads) - min(loads) <= 0.02 * sum(loads) / 5
    assert sharding.place(records.where("false"), sharding.read_map(spark, root, 2)).count() == 0
