"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a target in words. A source that is smaller than its target
is repeated in complete epochs first. The rest of the target is filled by an
Efraimidis-Spirakis sample: each document draws an exponential key divided by
its quality weight, and the documents with the least keys are taken until their
sizes add up to the rest. The document at the end is taken if that brings the
source nearer to its target.

The keys come from hashes of the document ids, so reruns agree. They also cut
a source into ``KEY_BANDS`` bands of known order: sums per band show in which
band the sample ends, and only that band is sorted, so no task sorts a source.

Null texts have size 0, and documents without a source form the last source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowmill.session import materialize
from rowmill.sources.tables import read_table

KEY_BANDS = 1024
WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """1 for plain prose, less the more markup symbols there are per word."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0))
    return F.lit(1.0) / (F.lit(1.0) + symbols / F.greatest(size, F.lit(1)))


def sampling_key(doc_id: Column, weight: Column, seed: int = 0) -> Column:
    """An exponential draw with rate ``weight``, fixed by the document's id."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(uniform) / weight


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``source, source_size``.

    Sources in code point order, null last, take the weights in turn and share
    the total by them. A target stops at ``max_epochs`` times its source's size;
    what it leaves is shared by weight among the others. Read in order of size per
    weight, the words each unit of weight could still get rise while sources
    stop and fall afterwards, so their maximum is the final share of a unit.
    The windows run over one row for each source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    left = F.sum("source_size").over(everywhere) - F.coalesce(
        F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    unit = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return capped.withColumn("unit", unit).select(
        "source", "source_size", F.least("cap", F.col("weight") * F.max("unit").over(everywhere)).alias("target")
    )


def plan_mix(keyed: DataFrame) -> DataFrame:
    """``source, source_size, target, epochs, last``: how often each source is taken whole, and
    the key and id of the last document that is taken once more.

    ``keyed`` holds ``source, size, key, doc_id`` of all documents and is read
    several times, so pass a stored table.
    """
    band = F.least(F.floor((F.lit(1.0) - F.exp(-F.col("key"))) * KEY_BANDS), F.lit(KEY_BANDS - 1)).cast("int")
    keyed = keyed.withColumn("band", band)
    bands = materialize(keyed.groupBy("source", "band").agg(F.sum("size").alias("band_size")), "mix_bands")
    sources = materialize(source_targets(bands.groupBy("source").agg(F.sum("band_size").alias("source_size"))), "mix_targets")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    sources = sources.withColumn("epochs", epochs.cast("int")).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    before = Window.partitionBy("source").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    started = bands.withColumn("start", F.coalesce(F.sum("band_size").over(before), F.lit(0)))
    ends = (
        started.join(sources, started["source"].eqNullSafe(sources["source"]))
        .where((F.col("start") <= F.col("rest")) & (F.col("start") + F.col("band_size") >= F.col("rest")))
        .select(started["source"].alias("end_source"), F.col("band").alias("end_band"), "start", "rest")
    )
    ends = materialize(ends, "mix_ends")
    running = Window.partitionBy("end_source", "band").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        keyed.join(ends, keyed["source"].eqNullSafe(ends["end_source"]) & (keyed["band"] == ends["end_band"]))
        .withColumn("middle", F.col("start") + F.sum("size").over(running) - F.col("size") / 2)
        .where(F.col("middle") <= F.col("rest"))
        .groupBy("end_source")
        .agg(F.max(F.struct("key", "doc_id")).alias("last"))
    )
    # A sample that ends before the first document of its band still holds all earlier bands.
    floor = ends.groupBy("end_source").agg(F.min("end_band").alias("first_band"))
    lasts = floor.join(last, floor["end_source"].eqNullSafe(last["end_source"]), "left").select(
        floor["end_source"], "last", "first_band"
    )
    return materialize(
        sources.join(lasts, sources["source"].eqNullSafe(lasts["end_source"]), "left").select(
            "source", "source_size", "target", "epochs", "last", (F.col("first_band") / KEY_BANDS).alias("low")
        ),
        "mix_plan",
    )


def copies(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the number of times the mix takes each row."""
    drawn = F.struct("key", "doc_id") <= F.col("last")
    earlier = F.floor((F.lit(1.0) - F.exp(-F.col("key"))) * KEY_BANDS) < F.col("low") * KEY_BANDS
    once_more = F.when(F.coalesce(drawn, F.lit(False)) | F.coalesce(earlier, F.lit(False)), 1).otherwise(0)
    return keyed.join(plan, keyed["source"].eqNullSafe(plan["source"]), "left").select(
        *[keyed[c] for c in keyed.columns], "source_size", "target", (F.col("epochs") + once_more).alias("copies")
    )


def _keyed(docs: DataFrame) -> DataFrame:
    sized = docs.select(F.struct("*").alias("record"), count_words(F.col("text")).alias("size"))
    return sized.select(
        "record",
        F.col("record.source").cast("string").alias("source"),
        F.col("record.doc_id").alias("doc_id"),
        "size",
        sampling_key(F.col("record.doc_id"), quality_weight(F.col("record.text"), F.col("size"))).alias("key"),
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as many times as the mix takes it."""
    plan = plan_mix(materialize(_keyed(docs.select("doc_id", "text", "source")).drop("record"), "mix_keys"))
    taken = copies(_keyed(docs), plan).where(F.col("copies") > 0)
    return taken.select("record", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("record.*")


def mix_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    keyed = materialize(_keyed(read_table(spark, table_dir, "documents").select("doc_id", "text", "source")).drop("record"), "mix_keys")
    return copies(keyed, plan_mix(keyed)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )
