"""What was known about a launch before it flew: the record of its rocket, pad and cores so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.timeline import totals_before
from skyledger.sources import read_table

COUNTS = ("rocket_completed", "rocket_failures", "pad_completed", "pad_failures",
          "core_flights", "core_landings")


def _core_records(cores: DataFrame, launches: DataFrame) -> DataFrame:
    """Per dated launch: earlier flights and landings of its cores, each core and launch once."""
    flights = (cores.where(F.col("core_id").isNotNull()).groupBy("launch_id", "core_id")
               .agg(F.max(F.when(F.col("landing_success") == 1, 1).otherwise(0)).alias("landed"))
               .join(launches.where(F.col("date_unix").isNotNull())
                     .select(F.col("id").alias("launch_id"), "date_unix", "flown"), "launch_id")
               .select("launch_id", "core_id", "date_unix", F.col("flown").alias("core_flights"),
                       (F.col("flown") * F.col("landed")).alias("core_landings")))
    earlier = totals_before(flights, "core_id", "date_unix", ["core_flights", "core_landings"])
    return (flights.select("launch_id", "core_id", "date_unix").join(earlier, ["core_id", "date_unix"])
            .groupBy("launch_id").agg(F.sum("core_flights").alias("core_flights"),
                                      F.sum("core_landings").alias("core_landings")))


def launch_track_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every launch, how its rocket, pad and cores had done in earlier launches.

    Only launches with a lesser time count, so no launch's own result, nor that of one at the same
    time, is in its row: the counts can serve as features of a risk model. A launch without a time
    has NULL counts; an unknown rocket, pad or core has no record."""
    flown = F.coalesce((F.col("upcoming") == 0).cast("int"), F.lit(0))
    launches = (read_table(spark, tables_dir, "launches")
                .select("id", "rocket", "launchpad", "date_unix", "success", flown.alias("flown"))
                .withColumn("completed", F.when(F.col("success").isin(0, 1), F.col("flown")).otherwise(0))
                .withColumn("failures", F.when(F.col("success") == 0, F.col("flown")).otherwise(0)))
    out = launches.select(F.col("id").alias("launch_id"), "rocket", "launchpad", "date_unix")
    for key, name in (("rocket", "rocket"), ("launchpad", "pad")):
        earlier = totals_before(launches, key, "date_unix", ["completed", "failures"])
        out = out.join(earlier.withColumnsRenamed({"completed": f"{name}_completed",
                                                   "failures": f"{name}_failures"}),
                       [key, "date_unix"], "left")
    out = out.join(_core_records(read_table(spark, tables_dir, "launch_cores"), launches), "launch_id", "left")
    return out.select("launch_id", *[F.when(F.col("date_unix").isNotNull(), F.coalesce(c, F.lit(0)))
                                     .cast("long").alias(c) for c in COUNTS])


# Every pair of launches with something in common: plain, and only for checking at small scale.
LAUNCH_TRACK_RECORDS_SQL = """
WITH flown AS (SELECT * FROM launches WHERE upcoming = 0),
flights AS (
  SELECT launch_id, core_id, max(CASE WHEN landing_success = 1 THEN 1 ELSE 0 END) AS landed
  FROM launch_cores WHERE core_id IS NOT NULL GROUP BY launch_id, core_id
), by_rocket AS (
  SELECT l.id, count(*) AS completed, count(*) FILTER (WHERE e.success = 0) AS failures
  FROM launches AS l JOIN flown AS e ON e.rocket = l.rocket AND e.date_unix < l.date_unix
  WHERE e.success IN (0, 1) GROUP BY l.id
), by_pad AS (
  SELECT l.id, count(*) AS completed, count(*) FILTER (WHERE e.success = 0) AS failures
  FROM launches AS l JOIN flown AS e ON e.launchpad = l.launchpad AND e.date_unix < l.date_unix
  WHERE e.success IN (0, 1) GROUP BY l.id
), by_core AS (
  SELECT l.id, count(*) AS flights, sum(other.landed) AS landings
  FROM launches AS l JOIN flights AS own ON own.launch_id = l.id
  JOIN flights AS other ON other.core_id = own.core_id
  JOIN flown AS e ON e.id = other.launch_id AND e.date_unix < l.date_unix
  GROUP BY l.id
)
SELECT l.id AS launch_id,
       CASE WHEN l.date_unix IS NOT NULL THEN coalesce(r.completed, 0) END AS rocket_completed,
       CASE WHEN l.date_unix IS NOT NULL THEN coalesce(r.failures, 0) END AS rocket_failures,
       CASE WHEN l.date_unix IS NOT NULL THEN coalesce(p.completed, 0) END AS pad_completed,
       CASE WHEN l.date_unix IS NOT NULL THEN coalesce(p.failures, 0) END AS pad_failures,
       CASE WHEN l.date_unix IS NOT NULL THEN coalesce(c.flights, 0) END AS core_flights,
       CASE WHEN l.date_unix IS NOT NULL THEN coalesce(c.landings, 0) END AS core_landings
FROM launches AS l LEFT JOIN by_rocket AS r ON r.id = l.id LEFT JOIN by_pad AS p ON p.id = l.id
LEFT JOIN by_core AS c ON c.id = l.id
"""
