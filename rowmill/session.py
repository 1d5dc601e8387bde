"""Session helpers: building a session and finding the shared work folder.

Jobs that cut lineage (checkpoints) or write intermediate tables put them in
the folder the cluster names in ``spark.checkpoint.dir``. That folder must be
on storage every executor can reach, so a lost executor never takes written
data with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "rowmill", **conf: str) -> SparkSession:
    """A session with the settings the jobs rely on.

    ANSI mode stays on so that a sum beyond 64 bits fails the job instead of
    wrapping; adaptive execution coalesces small shuffles and splits skewed
    join partitions; timestamps are read and printed in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder. A
    single-machine ``local`` session without one gets a fresh folder of its
    own; on a cluster a missing setting is an error, because a folder local
    to one machine would be lost with it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def use_small_batches(spark: SparkSession) -> None:
    """Pass rows to Python workers in batches of about 2 MB instead of up to 64 MB.

    Long texts fill large batches, and the executor and each worker hold a batch several times over."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2m")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``SparkContext`` the configured checkpoint folder so ``DataFrame.checkpoint`` works."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


def materialize(df, label: str):
    """Write ``df`` as a Parquet table in a fresh folder under the checkpoint root
    and return the table read back: the lineage is cut, and a lost executor
    loses nothing, because the data is on shared storage."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
