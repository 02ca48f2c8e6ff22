"""Data-quality audits of the stored tables: flag domains, null profiles and broken links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.integrity import column_cells, flag_domain, null_profile
from skyledger.schemas import FLAG_COLUMNS, SCHEMAS, STORED_TABLES
from skyledger.sources import read_table


def check_flag_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 0/1 flag column of the stored tables: values other than 0 and 1, and NULLs."""
    parts = [flag_domain(read_table(spark, tables_dir, t), t) for t in FLAG_COLUMNS]
    return reduce(DataFrame.unionByName, parts)


def table_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of every stored table: rows, nulls, blank strings and distinct values."""
    cells = reduce(DataFrame.unionByName,
                   [column_cells(read_table(spark, tables_dir, t), t) for t in STORED_TABLES])
    return null_profile(cells)


def dangling_payload_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored payload rows whose launch link names no existing launch (exact comparison)."""
    payloads = read_table(spark, tables_dir, "payloads").select("id", "launch_id")
    launch_ids = read_table(spark, tables_dir, "launches").select(F.col("id").alias("launch_id"))
    return payloads.where(F.col("launch_id").isNotNull()).join(launch_ids, "launch_id", "left_anti") \
        .select("id", "launch_id")


def orphan_launch_rockets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rocket references in launches that name no known rocket, with their use counts."""
    launches = read_table(spark, tables_dir, "launches").select("rocket", "flight_number")
    rockets = read_table(spark, tables_dir, "rockets").select(F.col("id").alias("rocket"))
    return (launches.where(F.col("rocket").isNotNull())
            .join(rockets.where(F.col("rocket").isNotNull()), "rocket", "left_anti")
            .groupBy("rocket")
            .agg(F.count(F.lit(1)).alias("launches"),
                 F.min("flight_number").alias("first_flight_number")))


def _flag_sql(table: str) -> str:
    parts = []
    for c in FLAG_COLUMNS[table]:
        parts.append(f"""SELECT '{table}' AS table_name, '{c}' AS column_name,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (0, 1)) AS bad_values,
       count(*) FILTER (WHERE {c} IS NULL) AS null_values
FROM {table}""")
    return "\nUNION ALL\n".join(parts)


CHECK_FLAG_DOMAIN_SQL = "\nUNION ALL\n".join(_flag_sql(t) for t in FLAG_COLUMNS)

DANGLING_PAYLOAD_LINKS_SQL = """
SELECT p.id, p.launch_id FROM payloads AS p
WHERE p.launch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM launches AS l WHERE l.id = p.launch_id)
"""

ORPHAN_LAUNCH_ROCKETS_SQL = """
SELECT rocket, count(*) AS launches, min(flight_number) AS first_flight_number
FROM launches AS l
WHERE rocket IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM rockets AS r WHERE r.id IS NOT NULL AND r.id = l.rocket)
GROUP BY rocket
"""


def _stored_columns(table: str) -> list[tuple[str, str]]:
    """(name, type) of a stored table's columns, read from its DDL (stored tables are flat)."""
    out = []
    for part in SCHEMAS[table].split(", "):
        name, typ = part.strip().split(" ", 1)
        out.append((name.strip("`"), typ.strip().upper()))
    return out


def _profile_sql(table: str) -> str:
    parts = []
    for name, typ in _stored_columns(table):
        col = f'"{name}"'
        blank = (f"count(*) FILTER (WHERE regexp_matches({col}, '^\\s*$'))" if typ == "STRING"
                 else "CAST(0 AS BIGINT)")
        parts.append(f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {col} IS NULL) AS nulls, {blank} AS blanks,
       count(DISTINCT {col}) AS distinct_values
FROM {table}""")
    return "\nUNION ALL\n".join(parts)


TABLE_NULL_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t) for t in STORED_TABLES)
