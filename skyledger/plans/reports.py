"""The registry's four standing reports and their close variants.

* failure rate of completed launches per year (and overall);
* mean days between consecutive flights of the same booster core;
* rankings of payload manufacturers and customers, the printed top 25 and top-8 shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import pct_half_up, ratio_half_up
from skyledger.operators.ranking import ranked, shares_with_other, token_counts, top_k
from skyledger.operators.timeline import span_gap_totals
from skyledger.plans.sql_snippets import json_tokens_sql, pct_sql
from skyledger.sources import read_table

DAY = 86400


def completed(launches: DataFrame) -> DataFrame:
    """Launches that have flown and have a known outcome."""
    return launches.where((F.col("upcoming") == 0) & F.col("success").isNotNull())


def failure_rates(launches: DataFrame, keys: list[str], with_successes: bool = True) -> DataFrame:
    """Failures, successes, total and failure percentage of completed launches per ``keys``.

    A success value other than 0 or 1 counts only in the total. With no keys there is exactly one
    row, whose percentage is NULL when nothing has completed.
    """
    aggs = [F.count_if(F.col("success") == 0).alias("failures")]
    if with_successes:
        aggs.append(F.count_if(F.col("success") == 1).alias("successes"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    out = completed(launches).groupBy(*keys).agg(*aggs)
    return out.withColumn("failure_rate_pct", pct_half_up("failures", "total"))


def failure_rate_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures, successes, total and failure percentage of completed launches per launch year,
    the null year first."""
    launches = read_table(spark, tables_dir, "launches")
    return failure_rates(launches, ["year"]).orderBy(F.asc_nulls_first("year"))


FAILURE_RATE_BY_YEAR_SQL = f"""
SELECT year,
       count(*) FILTER (WHERE success = 0) AS failures,
       count(*) FILTER (WHERE success = 1) AS successes,
       count(*) AS total,
       {pct_sql("count(*) FILTER (WHERE success = 0)", "count(*)")} AS failure_rate_pct
FROM launches
WHERE upcoming = 0 AND success IS NOT NULL
GROUP BY year
ORDER BY year NULLS FIRST
"""


def overall_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline figure: failure percentage over all completed launches, one row."""
    return failure_rates(read_table(spark, tables_dir, "launches"), [])


OVERALL_FAILURE_RATE_SQL = f"""
SELECT count(*) FILTER (WHERE success = 0) AS failures,
       count(*) FILTER (WHERE success = 1) AS successes,
       count(*) AS total,
       {pct_sql("count(*) FILTER (WHERE success = 0)", "count(*)")} AS failure_rate_pct
FROM launches
WHERE upcoming = 0 AND success IS NOT NULL
"""


def core_flight_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each core row with the time and year of its launch; rows whose launch is unknown drop out."""
    cores = read_table(spark, tables_dir, "launch_cores").select("id", "launch_id", "core_id")
    launches = read_table(spark, tables_dir, "launches").select(
        F.col("id").alias("launch_id"), "date_unix", "year")
    return cores.join(launches, "launch_id", "inner")


def mean_gap_days(flights: DataFrame, copies: str | None = None) -> DataFrame:
    """One row: mean days between consecutive dated flights of the same core, rounded half up to
    2 decimals on the exact ratio; NULL when there is no gap. With ``copies`` each row stands for
    that many flights."""
    totals = span_gap_totals(flights, "core_id", "date_unix", copies)
    return totals.select(
        ratio_half_up("gap_seconds", f"(gaps * {DAY})", 2).alias("average_days_between_flights"))


def avg_days_between_core_reuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean days between consecutive flights of the same core, all rows with an unknown core
    treated as one core."""
    return mean_gap_days(core_flight_times(spark, tables_dir))


def avg_days_between_known_core_reuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``avg_days_between_core_reuses`` but leaving out rows whose core is unknown."""
    return mean_gap_days(core_flight_times(spark, tables_dir).where(F.col("core_id").isNotNull()))


def _mean_gap_sql(core_filter: str) -> str:
    return f"""
WITH dated AS (
  SELECT lc.core_id, l.date_unix AS t
  FROM launch_cores AS lc JOIN launches AS l ON l.id = lc.launch_id
  WHERE l.date_unix IS NOT NULL {core_filter}
), gaps AS (
  SELECT t - lag(t) OVER (PARTITION BY core_id ORDER BY t) AS gap FROM dated
)
SELECT {pct_sql("sum(gap)", f"({DAY} * count(gap))", 2, 1)} AS average_days_between_flights
FROM gaps
"""


AVG_DAYS_BETWEEN_CORE_REUSES_SQL = _mean_gap_sql("")
AVG_DAYS_BETWEEN_KNOWN_CORE_REUSES_SQL = _mean_gap_sql("AND lc.core_id IS NOT NULL")


def manufacturer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    payloads = read_table(spark, tables_dir, "payloads").select("manufacturers_json")
    return token_counts(payloads, "manufacturers_json", "manufacturer")


def customer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    payloads = read_table(spark, tables_dir, "payloads").select("customers_json")
    return token_counts(payloads, "customers_json", "customer")


def top_manufacturers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload list entries per normalized manufacturer, most first."""
    return ranked(manufacturer_counts(spark, tables_dir), "manufacturer")


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload list entries per normalized customer, most first."""
    return ranked(customer_counts(spark, tables_dir), "customer")


def top_manufacturers_25(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 manufacturers with the most entries, as the report prints them."""
    return top_k(manufacturer_counts(spark, tables_dir), "manufacturer", 25)


def top_customers_25(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 customers with the most entries, as the report prints them."""
    return top_k(customer_counts(spark, tables_dir), "customer", 25)


def manufacturer_shares_top8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of the top 8 manufacturers, the rest folded into one 'other' slice."""
    return shares_with_other(manufacturer_counts(spark, tables_dir), "manufacturer", 8)


def customer_shares_top8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of the top 8 customers, the rest folded into one 'other' slice."""
    return shares_with_other(customer_counts(spark, tables_dir), "customer", 8)


def _token_count_sql(column: str, name: str) -> str:
    return f"""
SELECT token AS {name}, count(*) AS payload_count
FROM ({json_tokens_sql("payloads", column)}) AS t
GROUP BY token
ORDER BY payload_count DESC, {name}
"""


TOP_MANUFACTURERS_SQL = _token_count_sql("manufacturers_json", "manufacturer")
TOP_CUSTOMERS_SQL = _token_count_sql("customers_json", "customer")


def _top_sql(column: str, name: str, k: int) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY payload_count DESC, {name}) AS INTEGER) AS rank, {name}, payload_count
FROM ({_token_count_sql(column, name)}) AS c
ORDER BY rank
LIMIT {k}
"""


def _shares_sql(column: str, name: str, n: int) -> str:
    return f"""
WITH c AS ({_token_count_sql(column, name)}),
r AS (SELECT row_number() OVER (ORDER BY payload_count DESC, {name}) AS rank, {name}, payload_count FROM c),
t AS (SELECT count(*) AS tokens, sum(payload_count) AS total FROM c),
slices AS (
  SELECT rank, {name}, payload_count, false AS is_other FROM r WHERE rank <= {n}
  UNION ALL
  SELECT {n + 1}, 'other', CAST(sum(payload_count) AS BIGINT), true FROM r
  WHERE rank > {n} HAVING count(*) > 0
)
SELECT CAST(rank AS INTEGER) AS rank, {name}, payload_count,
       {pct_sql("payload_count", "(SELECT total FROM t)", 1)} AS share_pct, is_other
FROM slices ORDER BY rank
"""


TOP_MANUFACTURERS_25_SQL = _top_sql("manufacturers_json", "manufacturer", 25)
TOP_CUSTOMERS_25_SQL = _top_sql("customers_json", "customer", 25)
MANUFACTURER_SHARES_TOP8_SQL = _shares_sql("manufacturers_json", "manufacturer", 8)
CUSTOMER_SHARES_TOP8_SQL = _shares_sql("customers_json", "customer", 8)
