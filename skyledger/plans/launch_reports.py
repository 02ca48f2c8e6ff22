"""Reports over stored launches: reliability by rocket and pad, cadence, fairings, schedules,
static fires, crews, ships, running totals, streaks and stated-versus-observed success."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import pct_half_up
from skyledger.functions.json_values import parse_json_value
from skyledger.operators.timeline import previous_time, running_total
from skyledger.plans.reports import completed, failure_rates
from skyledger.plans.sql_snippets import pct_sql
from skyledger.sources import read_table

DAY = 86400.0


def rocket_names(rockets: DataFrame) -> DataFrame:
    """``(rocket, rocket_name)``, one row per non-null rocket id (the least name if an id repeats)."""
    return (rockets.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("rocket"))
            .agg(F.min("name").alias("rocket_name")))


def failure_rate_by_rocket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures, successes and failure percentage of completed launches per rocket, named."""
    rates = failure_rates(read_table(spark, tables_dir, "launches"), ["rocket"])
    names = rocket_names(read_table(spark, tables_dir, "rockets"))
    return rates.join(names, "rocket", "left").select(
        "rocket", "rocket_name", "failures", "successes", "total", "failure_rate_pct")


FAILURE_RATE_BY_ROCKET_SQL = f"""
WITH names AS (SELECT id, min(name) AS rocket_name FROM rockets WHERE id IS NOT NULL GROUP BY id),
rates AS (
  SELECT rocket, count(*) FILTER (WHERE success = 0) AS failures,
         count(*) FILTER (WHERE success = 1) AS successes, count(*) AS total
  FROM launches WHERE upcoming = 0 AND success IS NOT NULL GROUP BY rocket
)
SELECT r.rocket, n.rocket_name, r.failures, r.successes, r.total,
       {pct_sql("r.failures", "r.total")} AS failure_rate_pct
FROM rates AS r LEFT JOIN names AS n ON n.id = r.rocket
"""


def failure_rate_by_launchpad_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures, total and failure percentage of completed launches per pad and year."""
    return failure_rates(read_table(spark, tables_dir, "launches"), ["launchpad", "year"],
                         with_successes=False)


FAILURE_RATE_BY_LAUNCHPAD_YEAR_SQL = f"""
SELECT launchpad, year, count(*) FILTER (WHERE success = 0) AS failures, count(*) AS total,
       {pct_sql("count(*) FILTER (WHERE success = 0)", "count(*)")} AS failure_rate_pct
FROM launches WHERE upcoming = 0 AND success IS NOT NULL GROUP BY launchpad, year
"""


def launches_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launches, completed launches and failures per calendar month known to the month."""
    launches = read_table(spark, tables_dir, "launches")
    done = F.col("upcoming") == 0
    return (launches.where(F.col("year").isNotNull() & F.col("month").isNotNull())
            .groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("launches"), F.count_if(done).alias("completed"),
                 F.count_if(done & (F.col("success") == 0)).alias("failures"))
            .orderBy("year", "month"))


LAUNCHES_PER_MONTH_SQL = """
SELECT year, month, count(*) AS launches, count(*) FILTER (WHERE upcoming = 0) AS completed,
       count(*) FILTER (WHERE upcoming = 0 AND success = 0) AS failures
FROM launches WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month
"""


def fairing_recovery_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fairing recovery attempts, recoveries and recovery rate per launch year."""
    launches = read_table(spark, tables_dir, "launches")
    out = (launches.where(F.col("fairings_recovery_attempt") == 1).groupBy("year")
           .agg(F.count(F.lit(1)).alias("attempts"),
                F.count_if(F.col("fairings_recovered") == 1).alias("recovered"),
                F.count_if(F.col("fairings_recovered") == 0).alias("not_recovered")))
    return out.withColumn("recovery_rate_pct", pct_half_up("recovered", "(recovered + not_recovered)"))


FAIRING_RECOVERY_BY_YEAR_SQL = f"""
SELECT year, count(*) AS attempts, count(*) FILTER (WHERE fairings_recovered = 1) AS recovered,
       count(*) FILTER (WHERE fairings_recovered = 0) AS not_recovered,
       {pct_sql("count(*) FILTER (WHERE fairings_recovered = 1)",
                "count(*) FILTER (WHERE fairings_recovered IN (0, 1))")} AS recovery_rate_pct
FROM launches WHERE fairings_recovery_attempt = 1 GROUP BY year
"""


def upcoming_launch_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upcoming launches with planned date, precision, rocket name and pad, soonest first."""
    launches = read_table(spark, tables_dir, "launches").where(F.col("upcoming") == 1)
    dates = read_table(spark, tables_dir, "launch_dates").select(
        F.col("launch_id").alias("id"), "date_utc", "date_precision")
    names = rocket_names(read_table(spark, tables_dir, "rockets"))
    return (launches.join(dates, "id", "left").join(names, "rocket", "left")
            .select(F.col("id").alias("launch_id"), "name", "date_unix", "date_utc",
                    "date_precision", "rocket_name", "launchpad")
            .orderBy(F.asc_nulls_last("date_unix"), "launch_id"))


UPCOMING_LAUNCH_SCHEDULE_SQL = """
WITH names AS (SELECT id, min(name) AS rocket_name FROM rockets WHERE id IS NOT NULL GROUP BY id)
SELECT l.id AS launch_id, l.name, l.date_unix, d.date_utc, d.date_precision, n.rocket_name,
       l.launchpad
FROM launches AS l LEFT JOIN launch_dates AS d ON d.launch_id = l.id
LEFT JOIN names AS n ON n.id = l.rocket
WHERE l.upcoming = 1
ORDER BY l.date_unix NULLS LAST, l.id
"""


def static_fire_lead_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from static fire test to launch, count, mean and greatest per launch year."""
    launches = read_table(spark, tables_dir, "launches").select("id", "year", "date_unix")
    dates = read_table(spark, tables_dir, "launch_dates").select(
        F.col("launch_id").alias("id"), "static_fire_date_unix")
    lead = ((F.col("date_unix") - F.col("static_fire_date_unix")) / F.lit(DAY)).alias("lead")
    pairs = (launches.join(dates, "id", "inner")
             .where(F.col("date_unix").isNotNull() & F.col("static_fire_date_unix").isNotNull())
             .select("year", lead))
    return pairs.groupBy("year").agg(F.count(F.lit(1)).alias("launches"),
                                     F.avg("lead").alias("mean_lead_days"),
                                     F.max("lead").alias("max_lead_days"))


STATIC_FIRE_LEAD_DAYS_SQL = """
SELECT l.year, count(*) AS launches,
       avg((l.date_unix - d.static_fire_date_unix) / 86400.0) AS mean_lead_days,
       max((l.date_unix - d.static_fire_date_unix) / 86400.0) AS max_lead_days
FROM launches AS l JOIN launch_dates AS d ON d.launch_id = l.id
WHERE l.date_unix IS NOT NULL AND d.static_fire_date_unix IS NOT NULL
GROUP BY l.year
"""


def _array_elements(text: Column) -> Column:
    """Elements of JSON array text as variants; anything but a valid array gives none."""
    v = parse_json_value(text)
    return F.when(F.schema_of_variant(v).startswith("ARRAY"),
                  F.try_variant_get(v, "$", "array<variant>")).otherwise(
        F.array().cast("array<variant>"))


def _string_of(e: Column) -> Column:
    return F.when(F.schema_of_variant(e) == "STRING", F.variant_get(e, "$", "string"))


def crew_ids(text: Column) -> Column:
    """Crew ids of a crew list: string elements, or the string ``crew`` value of objects."""
    def one(e: Column) -> Column:
        member = F.variant_get(e, "$.crew", "variant")
        return F.when(F.schema_of_variant(e) == "STRING", F.variant_get(e, "$", "string")) \
            .when(F.schema_of_variant(e).startswith("OBJECT"), _string_of(member))
    return F.filter(F.transform(_array_elements(text), one), lambda x: x.isNotNull())


def string_elements(text: Column) -> Column:
    """String elements of JSON array text; other elements and other text give nothing."""
    return F.filter(F.transform(_array_elements(text), _string_of), lambda x: x.isNotNull())


def crew_flight_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crew member: launches flown and the first and last launch time."""
    launches = read_table(spark, tables_dir, "launches").select("id", "date_unix", "crew_json")
    flown = launches.select("id", "date_unix", F.explode(crew_ids(F.col("crew_json"))).alias("crew_id"))
    return flown.groupBy("crew_id").agg(F.countDistinct("id").alias("launches"),
                                        F.min("date_unix").alias("first_date_unix"),
                                        F.max("date_unix").alias("last_date_unix"))


CREW_FLIGHT_COUNTS_SQL = """
WITH arr AS (
  SELECT id, date_unix, crew_json FROM launches
  WHERE json_valid(crew_json) AND json_type(crew_json) = 'ARRAY'
), members AS (
  SELECT a.id, a.date_unix,
         CASE WHEN j.type = 'VARCHAR' THEN j.value ->> '$'
              WHEN j.type = 'OBJECT' AND json_type(j.value, '$.crew') = 'VARCHAR'
                   THEN j.value ->> '$.crew' END AS crew_id
  FROM arr AS a, json_each(a.crew_json) AS j
)
SELECT crew_id, count(DISTINCT id) AS launches, min(date_unix) AS first_date_unix,
       max(date_unix) AS last_date_unix
FROM members WHERE crew_id IS NOT NULL GROUP BY crew_id
"""


def ship_launch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ship: launches supported, from the launch and fairing ship lists."""
    launches = read_table(spark, tables_dir, "launches").select("id", "ships_json", "fairings_ships_json")
    support = launches.select("id", F.explode(string_elements(F.col("ships_json"))).alias("ship_id"),
                              F.lit(True).alias("support"), F.lit(False).alias("fairing"))
    fairing = launches.select("id", F.explode(string_elements(F.col("fairings_ships_json"))).alias("ship_id"),
                              F.lit(False).alias("support"), F.lit(True).alias("fairing"))
    uses = support.unionByName(fairing)
    return uses.groupBy("ship_id").agg(
        F.countDistinct("id").alias("launches"),
        F.countDistinct(F.when(F.col("support"), F.col("id"))).alias("as_support"),
        F.countDistinct(F.when(F.col("fairing"), F.col("id"))).alias("as_fairing"))


SHIP_LAUNCH_COUNTS_SQL = """
WITH uses AS (
  SELECT l.id, j.value ->> '$' AS ship_id, true AS support, false AS fairing
  FROM launches AS l, json_each(CASE WHEN json_valid(l.ships_json) AND json_type(l.ships_json) = 'ARRAY'
                                     THEN l.ships_json END) AS j
  WHERE j.type = 'VARCHAR'
  UNION ALL
  SELECT l.id, j.value ->> '$', false, true
  FROM launches AS l, json_each(CASE WHEN json_valid(l.fairings_ships_json)
                                          AND json_type(l.fairings_ships_json) = 'ARRAY'
                                     THEN l.fairings_ships_json END) AS j
  WHERE j.type = 'VARCHAR'
)
SELECT ship_id, count(DISTINCT id) AS launches,
       count(DISTINCT CASE WHEN support THEN id END) AS as_support,
       count(DISTINCT CASE WHEN fairing THEN id END) AS as_fairing
FROM uses GROUP BY ship_id
"""


def cumulative_launches_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed launches and failures per year with running totals since the first year.

    The running sums are a window over the per-year aggregate: one row per year, so the
    un-partitioned window sorts a few dozen rows, never the launches themselves.
    """
    per_year = (completed(read_table(spark, tables_dir, "launches"))
                .where(F.col("year").isNotNull()).groupBy("year")
                .agg(F.count(F.lit(1)).alias("launches"),
                     F.count_if(F.col("success") == 0).alias("failures")))
    upto = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (per_year.withColumn("cumulative_launches", F.sum("launches").over(upto))
           .withColumn("cumulative_failures", F.sum("failures").over(upto)))
    return out.withColumn("cumulative_failure_rate_pct",
                          pct_half_up("cumulative_failures", "cumulative_launches")).orderBy("year")


CUMULATIVE_LAUNCHES_BY_YEAR_SQL = f"""
WITH y AS (
  SELECT year, count(*) AS launches, count(*) FILTER (WHERE success = 0) AS failures
  FROM launches WHERE upcoming = 0 AND success IS NOT NULL AND year IS NOT NULL GROUP BY year
), c AS (
  SELECT year, launches, failures,
         CAST(sum(launches) OVER (ORDER BY year) AS BIGINT) AS cumulative_launches,
         CAST(sum(failures) OVER (ORDER BY year) AS BIGINT) AS cumulative_failures
  FROM y
)
SELECT *, {pct_sql("cumulative_failures", "cumulative_launches")} AS cumulative_failure_rate_pct
FROM c ORDER BY year
"""


def success_streaks_by_rocket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rocket: the longest run of consecutive successful completed launches and the current
    run, in order of launch time then flight number.

    Each success belongs to the run numbered by the failures before it; that number is a running
    total computed per time bucket (a dominant rocket is spread over many tasks), and the runs are
    then counted with ordinary aggregations.
    """
    rows = (read_table(spark, tables_dir, "launches")
            .where((F.col("upcoming") == 0) & F.col("success").isin(0, 1) & F.col("date_unix").isNotNull())
            .select("rocket", "date_unix", "flight_number", "success")
            .withColumn("_fail", (F.col("success") == 0).cast("long")))
    numbered = running_total(rows, "rocket", ["date_unix", "flight_number"], "_fail", "_run",
                             bucket_col="date_unix")
    runs = (numbered.where(F.col("success") == 1).groupBy("rocket", "_run")
            .agg(F.count(F.lit(1)).alias("_len")))
    per_rocket = rows.groupBy("rocket").agg(F.count(F.lit(1)).alias("completed"),
                                            F.sum("_fail").alias("_failures"))
    longest = runs.groupBy(F.col("rocket").alias("_lr")).agg(F.max("_len").alias("longest_streak"))
    last = runs.select(F.col("rocket").alias("_r"), F.col("_run").alias("_last_run"),
                       F.col("_len").alias("_last_len"))
    out = per_rocket.join(longest, F.col("rocket").eqNullSafe(F.col("_lr")), "left")
    out = out.join(last, F.col("rocket").eqNullSafe(F.col("_r"))
                   & (F.col("_failures") == F.col("_last_run")), "left")
    return out.select("rocket", "completed",
                      F.coalesce("longest_streak", F.lit(0)).cast("long").alias("longest_streak"),
                      F.coalesce("_last_len", F.lit(0)).cast("long").alias("current_streak"))


def rocket_success_rate_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rocket's stated success rate against the rate its completed launches show."""
    rockets = read_table(spark, tables_dir, "rockets").where(F.col("id").isNotNull())
    observed = (read_table(spark, tables_dir, "launches")
                .where((F.col("upcoming") == 0) & F.col("success").isin(0, 1))
                .groupBy(F.col("rocket").alias("id"))
                .agg(F.count(F.lit(1)).alias("completed"),
                     F.count_if(F.col("success") == 1).alias("_ok")))
    out = rockets.select("id", "name", F.col("success_rate_pct").alias("stated_pct")) \
        .join(observed, "id", "left") \
        .withColumn("completed", F.coalesce("completed", F.lit(0)).cast("long")) \
        .withColumn("observed_pct", pct_half_up("_ok", "completed"))
    return out.select(F.col("id").alias("rocket_id"), "name", "stated_pct", "completed",
                      "observed_pct", (F.col("observed_pct") - F.col("stated_pct")).alias("drift_pct"))


ROCKET_SUCCESS_RATE_DRIFT_SQL = f"""
WITH o AS (
  SELECT rocket, count(*) AS completed, count(*) FILTER (WHERE success = 1) AS ok
  FROM launches WHERE upcoming = 0 AND success IN (0, 1) GROUP BY rocket
)
SELECT r.id AS rocket_id, r.name, r.success_rate_pct AS stated_pct,
       coalesce(o.completed, 0) AS completed,
       {pct_sql("o.ok", "o.completed")} AS observed_pct,
       {pct_sql("o.ok", "o.completed")} - r.success_rate_pct AS drift_pct
FROM rockets AS r LEFT JOIN o ON o.rocket = r.id
WHERE r.id IS NOT NULL
"""


def launch_cadence_per_pad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pad: launches, dated launches, and the shortest and mean days between consecutive
    dated launches. The mean is the dated span over (dated - 1), so only the minimum needs each
    launch's predecessor, found with the bucketed timeline operator."""
    launches = read_table(spark, tables_dir, "launches").where(F.col("launchpad").isNotNull()) \
        .select("id", "launchpad", "date_unix")
    gaps = (previous_time(launches, "launchpad", "date_unix", out="_prev")
            .where(F.col("_prev").isNotNull())
            .groupBy("launchpad").agg(F.min(F.col("date_unix") - F.col("_prev")).alias("_min_gap")))
    per_pad = launches.groupBy("launchpad").agg(
        F.count(F.lit(1)).alias("launches"), F.count("date_unix").alias("dated"),
        (F.max("date_unix") - F.min("date_unix")).alias("_span"))
    return (per_pad.join(gaps, "launchpad", "left")
            .select("launchpad", "launches", "dated",
                    F.when(F.col("dated") >= 2, F.col("_min_gap") / F.lit(DAY)).alias("min_turnaround_days"),
                    F.when(F.col("dated") >= 2, F.col("_span") / (F.col("dated") - 1) / F.lit(DAY))
                    .alias("mean_turnaround_days")))


LAUNCH_CADENCE_PER_PAD_SQL = """
WITH g AS (
  SELECT launchpad, date_unix - lag(date_unix) OVER (PARTITION BY launchpad ORDER BY date_unix) AS gap
  FROM launches WHERE launchpad IS NOT NULL AND date_unix IS NOT NULL
), m AS (SELECT launchpad, min(gap) AS min_gap, avg(gap) AS mean_gap FROM g GROUP BY launchpad)
SELECT l.launchpad, count(*) AS launches, count(l.date_unix) AS dated,
       any_value(m.min_gap) / 86400.0 AS min_turnaround_days,
       any_value(m.mean_gap) / 86400.0 AS mean_turnaround_days
FROM launches AS l LEFT JOIN m ON m.launchpad = l.launchpad
WHERE l.launchpad IS NOT NULL GROUP BY l.launchpad
"""


SUCCESS_STREAKS_BY_ROCKET_SQL = """
WITH r AS (
  SELECT rocket, success,
         sum(CASE WHEN success = 0 THEN 1 ELSE 0 END) OVER (
           PARTITION BY rocket ORDER BY date_unix, flight_number ROWS UNBOUNDED PRECEDING) AS run
  FROM launches WHERE upcoming = 0 AND success IN (0, 1) AND date_unix IS NOT NULL
), runs AS (
  SELECT rocket, run, count(*) AS len FROM r WHERE success = 1 GROUP BY rocket, run
), per AS (
  SELECT rocket, count(*) AS completed, sum(CASE WHEN success = 0 THEN 1 ELSE 0 END) AS fails
  FROM r GROUP BY rocket
)
SELECT p.rocket, p.completed,
       CAST(coalesce((SELECT max(len) FROM runs WHERE runs.rocket IS NOT DISTINCT FROM p.rocket), 0) AS BIGINT)
         AS longest_streak,
       CAST(coalesce((SELECT len FROM runs WHERE runs.rocket IS NOT DISTINCT FROM p.rocket
                      AND runs.run = p.fails), 0) AS BIGINT) AS current_streak
FROM per AS p
"""
