"""Tables that ``foreachBatch`` sinks add to.

After a failure Spark repeats a micro-batch with the same rows. Each micro-batch has a folder of its
own and writes no row twice, so whatever is there twice after a repetition is a repetition: readers
drop it, and nothing has to record which micro-batches were written. The number of the micro-batch
is a partition column, so reading one of them reads no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.store import StoreFiles


def add_rows(rows: DataFrame, root: str, table: str, micro_batch: int) -> None:
    """Write the rows of one micro-batch; all of them differ."""
    rows.write.mode("append").parquet(f"{root}/{table}/micro_batch={micro_batch}")


def written_rows(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """All rows of a table with the ``micro_batch`` that wrote them, repetitions dropped."""
    return _as_written(spark, root, table, schema).distinct()


def newest_rows(spark: SparkSession, root: str, table: str, schema: str, key: str) -> DataFrame:
    """The row of each key that the last micro-batch with that key wrote."""
    rows = _as_written(spark, root, table, schema)
    values = F.struct(*[c for c in rows.columns if c not in (key, "micro_batch")])
    return rows.groupBy(key).agg(F.max_by(values, "micro_batch").alias("newest")).select(key, "newest.*")


def _as_written(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    schema = f"{schema}, micro_batch bigint"
    if not StoreFiles(spark, root).exists(f"{root}/{table}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{table}")
