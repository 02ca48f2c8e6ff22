"""Feed-side jobs: flatten each feed to stored shape, split dates, explode cores, and the
per-batch checks and counts that gate and summarise a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import flatten
from skyledger.operators.integrity import batch_violations
from skyledger.sources import read_table


def flatten_rocket_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rocket feed record as one flat stored-shape rocket row, keyed by seq."""
    return flatten.flatten_rockets(read_table(spark, tables_dir, "rocket_feed"))


def flatten_launch_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each launch feed record as one flat stored-shape launch row, keyed by seq."""
    return flatten.flatten_launches(read_table(spark, tables_dir, "launch_feed"))


def split_launch_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each launch feed record's raw date fields, unparsed, keyed by seq."""
    return flatten.split_launch_dates(read_table(spark, tables_dir, "launch_feed"))


def explode_feed_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of each launch feed record's cores list."""
    return flatten.explode_cores(read_table(spark, tables_dir, "launch_feed"))


def flatten_payload_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payload feed record as one flat stored-shape payload row, keyed by seq."""
    return flatten.flatten_payloads(read_table(spark, tables_dir, "payload_feed"))


def check_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: launch and rocket records missing a required field, and whether it may load."""
    return batch_violations(read_table(spark, tables_dir, "rocket_feed"),
                            read_table(spark, tables_dir, "launch_feed")).orderBy("batch")


def feed_records(rocket_feed: DataFrame, launch_feed: DataFrame,
                 payload_feed: DataFrame) -> DataFrame:
    """``(feed, batch, id)`` of every record of the three feeds."""
    return (rocket_feed.select(F.lit("rockets").alias("feed"), "batch", "id")
            .unionByName(launch_feed.select(F.lit("launches").alias("feed"), "batch", "id"))
            .unionByName(payload_feed.select(F.lit("payloads").alias("feed"), "batch", "id")))


def feed_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records fetched per feed and batch, every record counted, with their distinct ids."""
    records = feed_records(*[read_table(spark, tables_dir, t)
                             for t in ("rocket_feed", "launch_feed", "payload_feed")])
    return (records.groupBy("feed", "batch")
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("id").alias("distinct_ids"))
            .orderBy("feed", "batch"))


_DATE_OK = "regexp_matches(date_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')"

FLATTEN_ROCKET_FEED_SQL = """
SELECT seq, id, name, type, CAST(active AS INTEGER) AS active, stages, boosters, cost_per_launch,
       success_rate_pct, first_flight, country, company,
       struct_extract(height, 'meters') AS height_meters,
       struct_extract(diameter, 'meters') AS diameter_meters,
       struct_extract(mass, 'kg') AS mass_kg, description
FROM rocket_feed
"""

FLATTEN_LAUNCH_FEED_SQL = f"""
SELECT seq, id, flight_number, name,
       CASE WHEN {_DATE_OK} THEN CAST(substr(date_utc, 1, 4) AS INTEGER) END AS year,
       CASE WHEN {_DATE_OK} AND lower(date_precision) IN ('month', 'day', 'hour')
            THEN CAST(substr(date_utc, 6, 2) AS INTEGER) END AS month,
       CASE WHEN {_DATE_OK} AND lower(date_precision) IN ('day', 'hour')
            THEN CAST(substr(date_utc, 9, 2) AS INTEGER) END AS day,
       date_unix, id AS date_key, CAST(tbd AS INTEGER) AS tbd, CAST(net AS INTEGER) AS net,
       "window", rocket, CAST(success AS INTEGER) AS success, details,
       CAST(struct_extract(fairings, 'reused') AS INTEGER) AS fairings_reused,
       CAST(struct_extract(fairings, 'recovery_attempt') AS INTEGER) AS fairings_recovery_attempt,
       CAST(struct_extract(fairings, 'recovered') AS INTEGER) AS fairings_recovered,
       coalesce(CAST(to_json(struct_extract(fairings, 'ships')) AS VARCHAR), '[]') AS fairings_ships_json,
       coalesce(failures, '[]') AS failures_json,
       coalesce(crew, '[]') AS crew_json,
       coalesce(CAST(to_json(ships) AS VARCHAR), '[]') AS ships_json,
       coalesce(CAST(to_json(capsules) AS VARCHAR), '[]') AS capsules_json,
       launchpad, CAST(upcoming AS INTEGER) AS upcoming, CAST(auto_update AS INTEGER) AS auto_update
FROM launch_feed
"""

SPLIT_LAUNCH_DATES_SQL = """
SELECT seq, id AS launch_id, date_utc, date_local, date_precision, static_fire_date_utc,
       static_fire_date_unix
FROM launch_feed
"""

EXPLODE_FEED_CORES_SQL = """
SELECT seq, id AS launch_id, CAST(pos - 1 AS INTEGER) AS core_pos,
       struct_extract(c, 'core') AS core_id, struct_extract(c, 'flight') AS flight,
       CAST(struct_extract(c, 'gridfins') AS INTEGER) AS gridfins,
       CAST(struct_extract(c, 'legs') AS INTEGER) AS legs,
       CAST(struct_extract(c, 'reused') AS INTEGER) AS reused,
       CAST(struct_extract(c, 'landing_attempt') AS INTEGER) AS landing_attempt,
       CAST(struct_extract(c, 'landing_success') AS INTEGER) AS landing_success,
       struct_extract(c, 'landing_type') AS landing_type,
       struct_extract(c, 'landpad') AS landpad
FROM (SELECT seq, id, cores[pos] AS c, pos
      FROM launch_feed, range(1, len(cores) + 1) AS r(pos)
      WHERE cores IS NOT NULL)
"""

FLATTEN_PAYLOAD_FEED_SQL = """
SELECT seq, id, name, type, CAST(reused AS INTEGER) AS reused, launch AS launch_id,
       coalesce(CAST(to_json(customers) AS VARCHAR), '[]') AS customers_json,
       coalesce(CAST(to_json(manufacturers) AS VARCHAR), '[]') AS manufacturers_json,
       coalesce(CAST(to_json(nationalities) AS VARCHAR), '[]') AS nationalities_json,
       coalesce(norad_ids, '[]') AS norad_ids_json, mass_kg, mass_lbs, orbit, reference_system,
       regime, apoapsis_km, periapsis_km, inclination_deg, lifespan_years,
       coalesce(dragon, '{}') AS dragon_json
FROM payload_feed
"""

CHECK_REQUIRED_FIELDS_SQL = """
WITH l AS (
  SELECT batch, count(*) FILTER (WHERE id IS NULL OR name IS NULL OR flight_number IS NULL
                                    OR upcoming IS NULL) AS v
  FROM launch_feed GROUP BY batch
), r AS (
  SELECT batch, count(*) FILTER (WHERE name IS NULL) AS v FROM rocket_feed GROUP BY batch
)
SELECT coalesce(l.batch, r.batch) AS batch, CAST(coalesce(l.v, 0) AS BIGINT) AS launch_violations,
       CAST(coalesce(r.v, 0) AS BIGINT) AS rocket_violations,
       coalesce(l.v, 0) = 0 AND coalesce(r.v, 0) = 0 AS loadable
FROM l FULL OUTER JOIN r ON l.batch = r.batch
ORDER BY batch
"""

FEED_RECORD_COUNTS_SQL = """
WITH records AS (
  SELECT 'rockets' AS feed, batch, id FROM rocket_feed
  UNION ALL SELECT 'launches', batch, id FROM launch_feed
  UNION ALL SELECT 'payloads', batch, id FROM payload_feed
)
SELECT feed, batch, count(*) AS records, count(DISTINCT id) AS distinct_ids
FROM records GROUP BY feed, batch ORDER BY feed, batch
"""
