"""Exactly-once sinks for streaming queries.

Append-only results use Spark's file sink, whose commit log makes each batch
visible exactly once. Running aggregates are written as a changelog: every
micro-batch's updated rows go to their own ``batch=<id>`` folder, written
with overwrite, so a batch replayed after a restart replaces its earlier
attempt. The current result is the latest row per key over the changelog;
``compact_changelog`` writes that result as a snapshot so that later reads
only add the batches after it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk (checkpointed to the shared
    folder) so that large de-duplication state does not live on the JVM heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to ``<path>/batch=<id>``; a replay of the batch overwrites it.

    Once all of it is written, the batch is noted in ``<path>/_finished``."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    df.sparkSession.range(batch_id, batch_id + 1, 1, 1).write.mode("overwrite").parquet(f"{path}/_finished/note={batch_id}")


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to its own folder under ``path``."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)

    return write


def _greatest(spark: SparkSession, folder: str, column: str) -> int | None:
    """The greatest ``column`` of the table in ``folder``, if there is one."""
    try:
        return spark.read.parquet(folder).agg(F.max(column)).first()[0]
    except AnalysisException:
        return None


def _latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """The last batch covered by the newest snapshot of a changelog, if any."""
    return _greatest(spark, f"{path}/_snapshots", "upto")


def _last_finished(spark: SparkSession, path: str) -> int | None:
    """The last batch that was written to its end."""
    return _greatest(spark, f"{path}/_finished", "id")


def _latest_rows(spark: SparkSession, path: str, keys: Sequence[str], last: int | None = None) -> DataFrame:
    """Per key the row from its latest batch (up to batch ``last``), with that batch id.

    Starts from the newest snapshot and adds only the batches after it; the
    ``batch`` partition filter prunes the older folders without reading them."""
    log = spark.read.parquet(path)
    if last is not None:
        log = log.where(F.col("batch") <= last)
    upto = _latest_snapshot(spark, path)
    if upto is not None:
        snap = spark.read.parquet(f"{path}/_snapshots/upto={upto}")
        log = log.where(F.col("batch") > upto).unionByName(snap.select(*log.columns))
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = F.max_by(F.struct(*[F.col(v) for v in values], F.col("batch")), F.col("batch"))
    return log.groupBy(*keys).agg(latest.alias("_v")).select(
        *keys, *[F.col(f"_v.{v}").alias(v) for v in values], F.col("_v.batch").alias("batch")
    )


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current value per key: the row of each key from the latest batch."""
    return _latest_rows(spark, path, keys).drop("batch")


def compact_changelog(spark: SparkSession, path: str, keys: Sequence[str]) -> int | None:
    """Write the current rows of a changelog as a snapshot covering every finished batch.

    The last batch is fixed first and later ones are left out, so batches may land
    meanwhile. Without a finished batch nothing is written.

    Later reads start from the snapshot instead of aggregating all batches;
    the batch folders themselves stay. Returns the last batch covered."""
    upto = _last_finished(spark, path)
    if upto is None:
        return None
    rows = _latest_rows(spark, path, keys, upto)
    rows.write.mode("overwrite").parquet(f"{path}/_snapshots/upto={upto}")
    return upto


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows appended through per-batch folders."""
    return spark.read.parquet(path).drop("batch")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
