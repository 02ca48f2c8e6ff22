"""Session helpers and the shared scratch folder used to cut lineage and keep job state."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "skyledger", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    Times are read as written (UTC, no zone conversion) and adaptive execution is on so that
    joins pick broadcast or sort-merge at run time from measured sizes, small shuffle partitions
    are coalesced and skewed join partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep checkpoints, stream state and table versions under it. It must be visible to every
    executor, so it is never guessed: a session without the setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared scratch root, for one run of one job."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame, rows_per_task: int = 100_000) -> DataFrame:
    """``df`` from the shared checkpoint folder, with no more partitions than its rows call for.

    Adaptive execution merges the small partitions that a shuffle leaves, but not those of a
    checkpoint. A job of many steps would start, and write shuffle files for, every one of them again
    in each step."""
    df = df.checkpoint()
    return df.coalesce(max(1, -(-df.count() // rows_per_task)))
