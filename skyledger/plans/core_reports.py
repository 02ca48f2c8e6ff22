"""Reports over booster cores: flight histories, landings, reuse gaps and their distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import pct_half_up
from skyledger.operators.timeline import previous_time
from skyledger.plans.reports import core_flight_times
from skyledger.plans.sql_snippets import pct_sql
from skyledger.sources import read_table

DAY = 86400.0


def core_flight_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known core: flights, distinct launches, first and last launch time, landing attempts,
    landings and highest flight number. Aggregates combine map-side, so the core that flies most
    costs no more than any other."""
    cores = read_table(spark, tables_dir, "launch_cores").where(F.col("core_id").isNotNull())
    times = read_table(spark, tables_dir, "launches").select(F.col("id").alias("launch_id"), "date_unix")
    rows = cores.join(times, "launch_id", "left")
    return rows.groupBy("core_id").agg(
        F.count(F.lit(1)).alias("flights"), F.countDistinct("launch_id").alias("launches"),
        F.min("date_unix").alias("first_date_unix"), F.max("date_unix").alias("last_date_unix"),
        F.count_if(F.col("landing_attempt") == 1).alias("landing_attempts"),
        F.count_if(F.col("landing_success") == 1).alias("landings"),
        F.max("flight").alias("max_flight"))


CORE_FLIGHT_HISTORY_SQL = """
SELECT c.core_id, count(*) AS flights, count(DISTINCT c.launch_id) AS launches,
       min(l.date_unix) AS first_date_unix, max(l.date_unix) AS last_date_unix,
       count(*) FILTER (WHERE c.landing_attempt = 1) AS landing_attempts,
       count(*) FILTER (WHERE c.landing_success = 1) AS landings, max(c.flight) AS max_flight
FROM launch_cores AS c LEFT JOIN launches AS l ON l.id = c.launch_id
WHERE c.core_id IS NOT NULL GROUP BY c.core_id
"""


def _landing_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    out = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("landing_success") == 1).alias("successes"),
        F.count_if(F.col("landing_success") == 0).alias("failures"),
        F.count_if(F.col("landing_success").isNull()).alias("unknown"))
    return out


def landing_success_by_type_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempted landings per landing type and launch year, with outcome counts and rate."""
    cores = read_table(spark, tables_dir, "launch_cores").where(F.col("landing_attempt") == 1)
    years = read_table(spark, tables_dir, "launches").select(F.col("id").alias("launch_id"), "year")
    out = _landing_counts(cores.join(years, "launch_id", "left"), ["landing_type", "year"])
    return out.withColumn("success_rate_pct", pct_half_up("successes", "(successes + failures)"))


LANDING_SUCCESS_BY_TYPE_YEAR_SQL = f"""
SELECT c.landing_type, l.year, count(*) AS attempts,
       count(*) FILTER (WHERE c.landing_success = 1) AS successes,
       count(*) FILTER (WHERE c.landing_success = 0) AS failures,
       count(*) FILTER (WHERE c.landing_success IS NULL) AS unknown,
       {pct_sql("count(*) FILTER (WHERE c.landing_success = 1)",
                "count(*) FILTER (WHERE c.landing_success IN (0, 1))")} AS success_rate_pct
FROM launch_cores AS c LEFT JOIN launches AS l ON l.id = c.launch_id
WHERE c.landing_attempt = 1 GROUP BY c.landing_type, l.year
"""


def reused_core_landing_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing success of attempted landings for reused versus first-flight cores."""
    cores = read_table(spark, tables_dir, "launch_cores").where(F.col("landing_attempt") == 1)
    out = _landing_counts(cores, ["reused"]).drop("unknown")
    return out.withColumn("success_rate_pct", pct_half_up("successes", "(successes + failures)"))


REUSED_CORE_LANDING_RATE_SQL = f"""
SELECT reused, count(*) AS attempts, count(*) FILTER (WHERE landing_success = 1) AS successes,
       count(*) FILTER (WHERE landing_success = 0) AS failures,
       {pct_sql("count(*) FILTER (WHERE landing_success = 1)",
                "count(*) FILTER (WHERE landing_success IN (0, 1))")} AS success_rate_pct
FROM launch_cores WHERE landing_attempt = 1 GROUP BY reused
"""


def reuse_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight of a known core with the time of that core's previous dated flight."""
    flights = core_flight_times(spark, tables_dir).where(F.col("core_id").isNotNull())
    with_prev = previous_time(flights, "core_id", "date_unix", out="prev_date_unix", tie_break=("id",))
    return with_prev.withColumn(
        "gap_days", (F.col("date_unix") - F.col("prev_date_unix")) / F.lit(DAY))


def core_reuse_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every flight of a known core, the days since that core's previous flight."""
    return reuse_gaps(spark, tables_dir).select(
        "id", "core_id", "launch_id", "date_unix", "prev_date_unix", "gap_days")


CORE_REUSE_GAPS_SQL = """
WITH f AS (
  SELECT c.id, c.core_id, c.launch_id, l.date_unix
  FROM launch_cores AS c JOIN launches AS l ON l.id = c.launch_id WHERE c.core_id IS NOT NULL
), d AS (
  SELECT *, lag(date_unix) OVER (PARTITION BY core_id ORDER BY date_unix, id) AS prev_date_unix
  FROM f WHERE date_unix IS NOT NULL
)
SELECT id, core_id, launch_id, date_unix, prev_date_unix,
       (date_unix - prev_date_unix) / 86400.0 AS gap_days FROM d
UNION ALL
SELECT id, core_id, launch_id, date_unix, NULL, NULL FROM f WHERE date_unix IS NULL
"""


def gaps_with_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known-core reuse gaps (in days) with the launch year of the later flight."""
    return reuse_gaps(spark, tables_dir).where(F.col("gap_days").isNotNull()).select("year", "gap_days")


def nearest_rank(values: DataFrame, keys: list[str], value: str, fractions: dict[str, float],
                 bucket_width: float = 1.0) -> DataFrame:
    """Exact nearest-rank percentiles per group: the smallest value v such that at least the given
    fraction of the group's values are <= v. Columns: ``keys``, ``_total`` and one per fraction.

    Two-pass selection, so no task holds a whole group: first count values per
    ``(group, bucket of width bucket_width)`` (map-side combined) and find, from that small table,
    the bucket holding each target rank; then rank only the distinct values inside those buckets.
    """
    bucketed = values.withColumn("_bucket", F.floor(F.col(value) / F.lit(bucket_width)))
    per_bucket = bucketed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = (per_bucket.withColumn("_cum", F.sum("_n").over(upto))
                  .withColumn("_total", F.sum("_n").over(Window.partitionBy(*keys))))
    targets = None
    for name, p in fractions.items():
        rank = F.ceil(F.col("_total") * F.lit(p))
        hit = (per_bucket.where((F.col("_cum") >= rank) & (F.col("_cum") - F.col("_n") < rank))
               .select(*keys, "_bucket", "_total", F.lit(name).alias("_q"),
                       (rank - (F.col("_cum") - F.col("_n"))).alias("_rank_in_bucket")))
        targets = hit if targets is None else targets.unionByName(hit)
    key_match = [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in keys]
    t = targets.select(*[F.col(k).alias(f"_t_{k}") for k in keys], F.col("_bucket").alias("_t_bucket"),
                       "_total", "_q", "_rank_in_bucket")
    inside = (bucketed.join(t, [*key_match, F.col("_bucket") == F.col("_t_bucket")])
              .groupBy(*keys, "_q", "_rank_in_bucket", "_total", value).agg(F.count(F.lit(1)).alias("_m")))
    within = Window.partitionBy(*keys, "_q").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = (inside.withColumn("_c", F.sum("_m").over(within))
              .where(F.col("_c") >= F.col("_rank_in_bucket"))
              .groupBy(*keys, "_total").pivot("_q", list(fractions)).agg(F.min(value)))
    return picked


def gap_days_quantiles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile (nearest rank) of known-core reuse gaps per later-flight year."""
    q = nearest_rank(gaps_with_year(spark, tables_dir), ["year"], "gap_days",
                     {"p50_days": 0.5, "p90_days": 0.9})
    return q.select("year", F.col("_total").cast("long").alias("gaps"), "p50_days", "p90_days")


GAP_DAYS_QUANTILES_BY_YEAR_SQL = """
WITH f AS (
  SELECT c.core_id, l.date_unix, l.year
  FROM launch_cores AS c JOIN launches AS l ON l.id = c.launch_id
  WHERE c.core_id IS NOT NULL AND l.date_unix IS NOT NULL
), g AS (
  SELECT year, (date_unix - lag(date_unix) OVER (PARTITION BY core_id ORDER BY date_unix)) / 86400.0 AS gap
  FROM f
), r AS (
  SELECT year, gap, row_number() OVER (PARTITION BY year ORDER BY gap) AS rn,
         count(*) OVER (PARTITION BY year) AS n
  FROM g WHERE gap IS NOT NULL
)
SELECT year, any_value(n) AS gaps,
       min(gap) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_days,
       min(gap) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90_days
FROM r GROUP BY year
"""


def approx_gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of all known-core reuse gaps, with the exact count.

    ``percentile_approx`` merges fixed-size sketches built per partition; an accuracy of 10000
    keeps the rank error under 0.01% of the count."""
    gaps = reuse_gaps(spark, tables_dir).where(F.col("gap_days").isNotNull())
    q = F.percentile_approx("gap_days", [0.5, 0.9], 10000)
    return gaps.agg(F.count(F.lit(1)).alias("gaps"), q.alias("_q")).select(
        "gaps", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"))


def approx_distinct_cores_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct cores flown per launch year (HyperLogLog++, 1% relative error), with
    the exact number of flights."""
    cores = read_table(spark, tables_dir, "launch_cores").where(F.col("core_id").isNotNull())
    years = read_table(spark, tables_dir, "launches").select(F.col("id").alias("launch_id"), "year")
    return cores.join(years, "launch_id", "inner").groupBy("year").agg(
        F.approx_count_distinct("core_id", 0.01).alias("distinct_cores"),
        F.count(F.lit(1)).alias("flights"))


def core_cluster_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booster cores grouped into clusters that flew together on a launch, directly or through
    other cores: each core with the least core id of its cluster and the cluster's size."""
    from skyledger.operators.graph import connected_components
    cores = read_table(spark, tables_dir, "launch_cores").select("launch_id", "core_id")
    comps = connected_components(cores, "launch_id", "core_id")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select("core_id", "component", "component_size")


# Plain reachability over core pairs: fine for checking at small scale, which is all it is for.
CORE_CLUSTER_COMPONENTS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT DISTINCT core_id FROM launch_cores WHERE core_id IS NOT NULL AND launch_id IS NOT NULL
), edges AS (
  SELECT DISTINCT a.core_id AS src, b.core_id AS dst
  FROM launch_cores AS a JOIN launch_cores AS b ON a.launch_id = b.launch_id
  WHERE a.core_id IS NOT NULL AND b.core_id IS NOT NULL
), reach(node, r) AS (
  SELECT core_id, core_id FROM nodes
  UNION
  SELECT reach.node, edges.dst FROM reach JOIN edges ON edges.src = reach.r
), comp AS (
  SELECT node AS core_id, min(r) AS component FROM reach GROUP BY node
)
SELECT core_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""
