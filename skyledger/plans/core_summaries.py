"""Stored yearly summaries of core flights, from which any span of years can be answered.

A summary holds a year's number of flights and a HyperLogLog sketch of its core ids. Sketches of
several years merge into that of the whole span, so a core that flew in many years counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.session import fresh_dir
from skyledger.sources import read_table

#: Sketches have two to the power of this many registers: a standard error of about 0.8 %.
SKETCH_BITS = 14


def yearly_core_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per launch year: ``flights`` of known cores and ``cores``, a sketch of their ids."""
    cores = read_table(spark, tables_dir, "launch_cores").where(F.col("core_id").isNotNull())
    years = (read_table(spark, tables_dir, "launches").where(F.col("year").isNotNull())
             .select(F.col("id").alias("launch_id"), "year"))
    # Sketches pass over empty text, so each id is given a first letter.
    core = F.concat(F.lit("c"), F.col("core_id"))
    return cores.join(years, "launch_id").groupBy("year").agg(
        F.count(F.lit(1)).alias("flights"), F.hll_sketch_agg(core, SKETCH_BITS).alias("cores"))


def cores_between_years(summaries: DataFrame) -> DataFrame:
    """For every pair of years that both have a summary: the flights from one to the other, both
    included, and about how many different cores flew them.

    Works on one row per year, so its windows stay small however many flights there were."""
    starts = F.collect_list("year").over(Window.orderBy("year"))
    span = Window.partitionBy("from_year").orderBy("year")
    return (summaries.withColumn("starts", starts).withColumn("from_year", F.explode("starts"))
            .select("from_year", F.col("year").alias("to_year"),
                    F.sum("flights").over(span).alias("flights"),
                    F.hll_sketch_estimate(F.hll_union_agg("cores").over(span)).alias("distinct_cores")))


def approx_cores_between_years(spark: SparkSession, tables_dir: str,
                               summaries_dir: str | None = None) -> DataFrame:
    """Approximate number of different cores flown in any span of years, with the exact number of
    flights. The yearly summaries are written to ``summaries_dir``, a new folder; later questions
    need only them (``cores_between_years``)."""
    path = summaries_dir or fresh_dir(spark, "core-summaries")
    yearly_core_summaries(spark, tables_dir).write.mode("errorifexists").parquet(path)
    return cores_between_years(spark.read.parquet(path))
