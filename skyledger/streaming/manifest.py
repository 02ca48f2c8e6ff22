"""The payload manifest: which launch each payload flies on, announced once both are known.

Payload and launch records arrive in any order. Both sides wait in the state of a stream-stream
join, spread by launch id, and the announcements go to a file sink whose log commits every
micro-batch once, so a restarted query neither loses nor repeats an announcement.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skyledger.session import fresh_dir
from skyledger.sources import read_table, stream_table

LAUNCH_SCHEMA = "id string, seq bigint, batch bigint, name string, date_unix bigint"
MANIFEST_SCHEMA = ("seq bigint, payload_id string, launch_id string, launch_seq bigint, "
                   "launch_name string, date_unix bigint, waited boolean")


def _first_record(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The record with the least seq of a launch id not seen before; nothing for a known one."""
    if state.exists:
        return
    first = None
    for part in parts:
        rows = part if first is None else pd.concat([first, part])
        first = rows.nsmallest(1, "seq")
    state.update((True,))
    yield first


def start_payload_manifest(spark: SparkSession, launches: DataFrame, launch_stream: DataFrame,
                           payload_stream: DataFrame, state_root: str,
                           available_now: bool = True) -> StreamingQuery:
    """Announce the launch of every payload record, repeated records included.

    A launch is known by its row in ``launches`` or else by its first record in the launch stream,
    whose later records change nothing. Payloads of stored launches are announced at once; those
    without a launch id never are, and are not kept."""
    stored = launches.select(F.col("id").alias("launch_id"), "name", F.col("date_unix"))
    payloads = payload_stream.where(F.col("launch").isNotNull()).select(
        "seq", F.col("id").alias("payload_id"), F.col("launch").alias("launch_id"), "batch")
    at_once = payloads.join(stored, "launch_id").select(
        "seq", "payload_id", "launch_id", F.lit(None).cast("long").alias("launch_seq"),
        F.col("name").alias("launch_name"), "date_unix", F.lit(False).alias("waited"))

    stored_ids = stored.select("launch_id")
    new = (launch_stream.where(F.col("id").isNotNull()).select("id", "seq", "batch", "name", "date_unix")
           .join(stored_ids.withColumnRenamed("launch_id", "id"), "id", "left_anti")
           .groupBy("id").applyInPandasWithState(_first_record, LAUNCH_SCHEMA, "known boolean", "append",
                                                 GroupStateTimeout.NoTimeout)
           .select(F.col("id").alias("launch_id"), F.col("seq").alias("launch_seq"),
                   F.col("batch").alias("launch_batch"), F.col("name").alias("launch_name"), "date_unix"))
    in_time = payloads.join(stored_ids, "launch_id", "left_anti").join(new, "launch_id").select(
        "seq", "payload_id", "launch_id", "launch_seq", "launch_name", "date_unix",
        F.coalesce(F.col("launch_batch") > F.col("batch"), F.lit(False)).alias("waited"))

    writer = (at_once.unionByName(in_time).writeStream.outputMode("append").format("parquet")
              .option("path", f"{state_root}/manifest").option("checkpointLocation", f"{state_root}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def payload_manifest(spark: SparkSession, state_root: str) -> DataFrame:
    """The announcements so far."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{state_root}/manifest")


def stream_payload_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which launch each payload record flies on, from the launch and payload feed streams, and
    whether the payload had to wait for a later batch to bring its launch."""
    root = fresh_dir(spark, "stream-payload-manifest")
    start_payload_manifest(spark, read_table(spark, tables_dir, "launches"),
                           stream_table(spark, tables_dir, "launch_feed"),
                           stream_table(spark, tables_dir, "payload_feed"), root).awaitTermination()
    return payload_manifest(spark, root)


STREAM_PAYLOAD_MANIFEST_SQL = """
WITH first_records AS (
  SELECT * FROM launch_feed WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM launches)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
), known AS (
  SELECT id, NULL::BIGINT AS seq, NULL::BIGINT AS batch, name, date_unix FROM launches
  UNION ALL SELECT id, seq, batch, name, date_unix FROM first_records
)
SELECT p.seq, p.id AS payload_id, k.id AS launch_id, k.seq AS launch_seq, k.name AS launch_name,
       k.date_unix, coalesce(k.batch > p.batch, false) AS waited
FROM payload_feed AS p JOIN known AS k ON k.id = p.launch
"""
