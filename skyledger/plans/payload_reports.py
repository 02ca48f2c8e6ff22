"""Reports over payloads: rankings of list values, links to launches, mass and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.json_values import json_tokens
from skyledger.operators.ranking import ranked, token_counts
from skyledger.plans.sql_snippets import json_tokens_sql
from skyledger.sources import read_table


def _launch_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "launches").select(F.col("id").alias("launch_id"), "year")


def nationality_payload_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload list entries per normalized nationality, most first."""
    payloads = read_table(spark, tables_dir, "payloads").select("nationalities_json")
    return ranked(token_counts(payloads, "nationalities_json", "nationality"), "nationality")


NATIONALITY_PAYLOAD_COUNTS_SQL = f"""
SELECT token AS nationality, count(*) AS payload_count
FROM ({json_tokens_sql("payloads", "nationalities_json")}) AS t
GROUP BY token ORDER BY payload_count DESC, nationality
"""


def customer_manufacturer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many payloads link each normalized customer with each normalized manufacturer.

    Pairs are formed inside one payload row only, from its two small distinct token sets; the
    pair counts then combine map-side, so a dominant pair is cheap."""
    payloads = read_table(spark, tables_dir, "payloads").select("customers_json", "manufacturers_json")
    sets = payloads.select(F.array_distinct(json_tokens(F.col("customers_json"))).alias("c"),
                           F.array_distinct(json_tokens(F.col("manufacturers_json"))).alias("m"))
    pairs = sets.select(F.explode("c").alias("customer"), "m").select(
        "customer", F.explode("m").alias("manufacturer"))
    return pairs.groupBy("customer", "manufacturer").agg(F.count(F.lit(1)).alias("payloads"))


CUSTOMER_MANUFACTURER_PAIRS_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, * FROM payloads),
c AS (SELECT DISTINCT rid, token FROM ({json_tokens_sql("p", "customers_json", "rid")}) AS x),
m AS (SELECT DISTINCT rid, token FROM ({json_tokens_sql("p", "manufacturers_json", "rid")}) AS y)
SELECT c.token AS customer, m.token AS manufacturer, count(*) AS payloads
FROM c JOIN m ON c.rid = m.rid GROUP BY 1, 2
"""


def _mass_per_launch(payloads: DataFrame) -> DataFrame:
    """Per non-null launch link: linked payload rows, those with a mass, and their total mass.
    Aggregating before the join keeps the join one row per launch."""
    return (payloads.where(F.col("launch_id").isNotNull()).groupBy("launch_id")
            .agg(F.count(F.lit(1)).alias("payloads"), F.count("mass_kg").alias("with_mass"),
                 F.sum("mass_kg").alias("total_mass_kg")))


def payloads_per_launch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked payloads and their total mass for every launch, zero included."""
    launches = read_table(spark, tables_dir, "launches").select(F.col("id").alias("launch_id"))
    mass = _mass_per_launch(read_table(spark, tables_dir, "payloads"))
    return launches.join(mass, "launch_id", "left").select(
        "launch_id", F.coalesce("payloads", F.lit(0)).cast("long").alias("payloads"),
        F.coalesce("with_mass", F.lit(0)).cast("long").alias("with_mass"),
        F.when(F.col("with_mass") > 0, F.col("total_mass_kg")).alias("total_mass_kg"))


PAYLOADS_PER_LAUNCH_SQL = """
WITH m AS (
  SELECT launch_id, count(*) AS payloads, count(mass_kg) AS with_mass, sum(mass_kg) AS total_mass_kg
  FROM payloads WHERE launch_id IS NOT NULL GROUP BY launch_id
)
SELECT l.id AS launch_id, coalesce(m.payloads, 0) AS payloads, coalesce(m.with_mass, 0) AS with_mass,
       m.total_mass_kg
FROM launches AS l LEFT JOIN m ON m.launch_id = l.id
"""


def heaviest_launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 launches that carried the most payload mass."""
    from skyledger.operators.ranking import top_k
    launches = read_table(spark, tables_dir, "launches").select(
        F.col("id").alias("launch_id"), "name", "year")
    mass = _mass_per_launch(read_table(spark, tables_dir, "payloads")).where(F.col("with_mass") > 0)
    joined = mass.join(launches, "launch_id", "inner")
    top = top_k(joined.select("launch_id", "total_mass_kg"), "launch_id", 25, count="total_mass_kg")
    return top.join(joined.drop("total_mass_kg"), "launch_id", "inner").select(
        "rank", "launch_id", "name", "year", "total_mass_kg", "payloads").orderBy("rank")


HEAVIEST_LAUNCHES_SQL = """
WITH m AS (
  SELECT launch_id, count(*) AS payloads, count(mass_kg) AS with_mass, sum(mass_kg) AS total_mass_kg
  FROM payloads WHERE launch_id IS NOT NULL GROUP BY launch_id
)
SELECT CAST(row_number() OVER (ORDER BY m.total_mass_kg DESC, l.id) AS INTEGER) AS rank,
       l.id AS launch_id, l.name, l.year, m.total_mass_kg, m.payloads
FROM m JOIN launches AS l ON l.id = m.launch_id
WHERE m.with_mass > 0
ORDER BY rank LIMIT 25
"""


def payload_mass_by_orbit_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload count and mass per orbit and launch year, for payloads linked to a known launch."""
    payloads = read_table(spark, tables_dir, "payloads").select("launch_id", "orbit", "mass_kg")
    rows = payloads.where(F.col("launch_id").isNotNull()).join(
        _launch_years(spark, tables_dir), "launch_id", "inner")
    out = rows.groupBy("orbit", "year").agg(
        F.count(F.lit(1)).alias("payloads"), F.count("mass_kg").alias("with_mass"),
        F.sum("mass_kg").alias("total_mass_kg"))
    return out.withColumn("mean_mass_kg", F.col("total_mass_kg") / F.col("with_mass"))


PAYLOAD_MASS_BY_ORBIT_YEAR_SQL = """
SELECT p.orbit, l.year, count(*) AS payloads, count(p.mass_kg) AS with_mass,
       sum(p.mass_kg) AS total_mass_kg, sum(p.mass_kg) / count(p.mass_kg) AS mean_mass_kg
FROM payloads AS p JOIN launches AS l ON l.id = p.launch_id GROUP BY p.orbit, l.year
"""


def rocket_cost_per_kg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rocket: successful launches, payload mass they delivered and list price per kg."""
    rockets = read_table(spark, tables_dir, "rockets").where(F.col("id").isNotNull())
    ok = (read_table(spark, tables_dir, "launches")
          .where((F.col("upcoming") == 0) & (F.col("success") == 1))
          .select(F.col("id").alias("launch_id"), "rocket"))
    per_rocket_launches = ok.groupBy("rocket").agg(F.count(F.lit(1)).alias("successful_launches"))
    mass = (_mass_per_launch(read_table(spark, tables_dir, "payloads"))
            .join(ok, "launch_id", "inner").groupBy("rocket")
            .agg(F.sum("total_mass_kg").alias("delivered_mass_kg")))
    out = (rockets.select(F.col("id").alias("rocket"), "name", "cost_per_launch")
           .join(per_rocket_launches, "rocket", "left").join(mass, "rocket", "left")
           .withColumn("successful_launches", F.coalesce("successful_launches", F.lit(0)).cast("long"))
           .withColumn("delivered_mass_kg", F.coalesce("delivered_mass_kg", F.lit(0.0))))
    return out.select(
        F.col("rocket").alias("rocket_id"), "name", "successful_launches", "delivered_mass_kg",
        F.when(F.col("delivered_mass_kg") != 0,
               F.col("cost_per_launch") * F.col("successful_launches") / F.col("delivered_mass_kg"))
        .alias("cost_per_kg"))


ROCKET_COST_PER_KG_SQL = """
WITH ok AS (SELECT id, rocket FROM launches WHERE upcoming = 0 AND success = 1),
n AS (SELECT rocket, count(*) AS k FROM ok GROUP BY rocket),
m AS (SELECT ok.rocket, sum(p.mass_kg) AS kg FROM payloads AS p JOIN ok ON ok.id = p.launch_id GROUP BY ok.rocket)
SELECT r.id AS rocket_id, r.name, coalesce(n.k, 0) AS successful_launches,
       coalesce(m.kg, 0.0) AS delivered_mass_kg,
       CASE WHEN coalesce(m.kg, 0.0) <> 0 THEN r.cost_per_launch * coalesce(n.k, 0) / m.kg END AS cost_per_kg
FROM rockets AS r LEFT JOIN n ON n.rocket = r.id LEFT JOIN m ON m.rocket = r.id
WHERE r.id IS NOT NULL
"""


def _tokens_with_launch(spark: SparkSession, tables_dir: str, column: str, token: str) -> DataFrame:
    payloads = read_table(spark, tables_dir, "payloads").select("launch_id", column)
    return payloads.select("launch_id", F.explode(json_tokens(F.col(column))).alias(token))


def customer_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalized customer: entries, distinct known launches and first and last launch year."""
    # Added up per launch first, which leaves one row per customer without a launch.
    tokens = _tokens_with_launch(spark, tables_dir, "customers_json", "customer").groupBy(
        "customer", "launch_id").agg(F.count(F.lit(1)).alias("entries"))
    linked = tokens.join(_launch_years(spark, tables_dir).withColumnRenamed("launch_id", "_known"),
                         F.col("launch_id") == F.col("_known"), "left")
    return linked.groupBy("customer").agg(
        F.sum("entries").alias("entries"), F.countDistinct("_known").alias("launches"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))


CUSTOMER_ACTIVITY_SPAN_SQL = f"""
WITH t AS ({json_tokens_sql("payloads", "customers_json", "launch_id")})
SELECT t.token AS customer, count(*) AS entries, count(DISTINCT l.id) AS launches,
       min(l.year) AS first_year, max(l.year) AS last_year
FROM t LEFT JOIN launches AS l ON l.id = t.launch_id GROUP BY t.token
"""


def manufacturer_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manufacturer entries per launch year, for payloads linked to a known launch."""
    tokens = _tokens_with_launch(spark, tables_dir, "manufacturers_json", "manufacturer")
    rows = tokens.where(F.col("launch_id").isNotNull()).join(
        _launch_years(spark, tables_dir), "launch_id", "inner")
    return rows.groupBy("year", "manufacturer").agg(F.count(F.lit(1)).alias("payload_count"))


MANUFACTURER_TREND_BY_YEAR_SQL = f"""
WITH t AS ({json_tokens_sql("payloads", "manufacturers_json", "launch_id")})
SELECT l.year, t.token AS manufacturer, count(*) AS payload_count
FROM t JOIN launches AS l ON l.id = t.launch_id GROUP BY l.year, t.token
"""


def approx_top_manufacturers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy hitters: manufacturers holding at least 1% of all manufacturer entries.

    Counting is a map-side-combined aggregation (one partial row per token and partition), which is
    already sketch-sized, so the counts here are exact and trivially within any error bound."""
    counts = token_counts(read_table(spark, tables_dir, "payloads").select("manufacturers_json"),
                          "manufacturers_json", "manufacturer")
    total = counts.agg(F.sum("payload_count")).scalar()
    return (counts.where(F.col("payload_count") * 100 >= total)
            .orderBy(F.desc("payload_count"), "manufacturer"))


def approx_distinct_customers_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per launch year (HyperLogLog++, 1% relative error) with the
    exact number of customer entries."""
    tokens = _tokens_with_launch(spark, tables_dir, "customers_json", "customer")
    rows = tokens.where(F.col("launch_id").isNotNull()).join(
        _launch_years(spark, tables_dir), "launch_id", "inner")
    return rows.groupBy("year").agg(F.approx_count_distinct("customer", 0.01).alias("distinct_customers"),
                                    F.count(F.lit(1)).alias("entries"))
