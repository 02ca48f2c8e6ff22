"""What each load changed: published row changes, and reports kept current from them.

``write_changes`` compares every new version of the stored tables with the one before and writes
the rows that came and went, so that copies of the tables can follow without a full reload. Of a
loaded batch it compares only the rows that the batch touched; of a correction, whole tables.
``write_reports`` brings the four standing reports up to date from these changes. It keeps what
every row adds to a report as signed counts per version: version 0 adds all its rows, each later
version only its changes, and a report of a version is the sum up to there.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import pct_half_up
from skyledger.functions.json_values import json_tokens
from skyledger.operators.changes import row_changes
from skyledger.plans.load import TABLES, in_parallel, run_load, touched_rows
from skyledger.plans.reports import completed, mean_gap_days
from skyledger.schemas import struct_type
from skyledger.session import fresh_dir
from skyledger.sources import read_table
from skyledger.sources.store import StoreFiles, Version, committed_versions

CHANGE_COUNTS = "version bigint, batch bigint, table_name string, rows_added bigint, rows_removed bigint"


def _compared(table: str) -> list[str]:
    """The columns that make up a row's value; core ids are given out anew with every resend."""
    return [c for c in struct_type(table).names if (table, c) != ("launch_cores", "id")]


def _write_change(spark: SparkSession, before: Version, after: Version, table: str, path: str) -> tuple[int, int]:
    old, new = touched_rows(spark, after, table) if after.history else (
        read_table(spark, v.tables_dir, table) for v in (before, after))
    changes = row_changes(old, new, _compared(table))
    seen = Observation()
    changes.observe(seen, F.sum(F.greatest("copies", F.lit(0))).alias("added"),
                    F.sum(F.greatest(-F.col("copies"), F.lit(0))).alias("removed")
                    ).write.mode("errorifexists").parquet(path)
    return seen.get["added"] or 0, seen.get["removed"] or 0


def write_changes(spark: SparkSession, store_root: str, changes_dir: str, after: int = 0) -> DataFrame:
    """Write what every version later than ``after`` changed in each stored table; return the counts.

    ``<changes_dir>/<table>/version=<n>`` holds the row values that version n has more or less often
    than the one before: ``copies`` is how many were added or, if negative, removed. JSON text is
    in one canonical spelling. A version that left the tables as they were writes nothing."""
    versions = committed_versions(StoreFiles(spark, store_root))
    later = range(after + 1, len(versions))
    jobs = {(n, t): partial(_write_change, spark, versions[n - 1], versions[n], t,
                            f"{changes_dir}/{t}/version={n}")
            for n in later if versions[n].tables_dir != versions[n - 1].tables_dir for t in TABLES}
    counts = in_parallel(jobs) if jobs else {}
    return spark.createDataFrame([(n, versions[n].batch, t, *counts.get((n, t), (0, 0)))
                                  for n in later for t in TABLES], CHANGE_COUNTS)


def store_version_changes(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                          changes_dir: str | None = None) -> DataFrame:
    """Load all feed batches and publish what each changed: rows added to and removed from every
    stored table, per version. The rows themselves are written to ``changes_dir``, a new folder."""
    store_root = store_root or fresh_dir(spark, "registry-store")
    run_load(spark, tables_dir, tables_dir, store_root)
    return write_changes(spark, store_root, changes_dir or fresh_dir(spark, "registry-changes"))


# Reports kept current ---------------------------------------------------------------------------

def _outcomes(launches: DataFrame) -> DataFrame:
    return completed(launches).groupBy("year").agg(
        F.sum(F.when(F.col("success") == 0, F.col("copies")).otherwise(0)).alias("failures"),
        F.sum(F.when(F.col("success") == 1, F.col("copies")).otherwise(0)).alias("successes"),
        F.sum("copies").alias("total"))


def _flights(cores: DataFrame, launches: DataFrame) -> DataFrame:
    """How often each core flew at each time; the copies of joined rows multiply."""
    times = launches.where(F.col("date_unix").isNotNull()).select(
        F.col("id").alias("launch_id"), "date_unix", F.col("copies").alias("_times"))
    return (cores.select("launch_id", "core_id", "copies").join(times, "launch_id")
            .groupBy("core_id", "date_unix").agg(F.sum(F.col("copies") * F.col("_times")).alias("copies")))


def _entries(payloads: DataFrame) -> DataFrame:
    """How many list entries name each manufacturer and customer."""
    parts = [payloads.select(F.lit(role).alias("role"), "copies",
                             F.explode(json_tokens(F.col(f"{role}s_json"))).alias("token"))
             for role in ("manufacturer", "customer")]
    return parts[0].unionByName(parts[1]).groupBy("role", "token").agg(F.sum("copies").alias("copies"))


def _contributions(spark: SparkSession, versions: list[Version], changes_dir: str,
                   n: int) -> dict[str, DataFrame]:
    """What version ``n`` adds to the counts behind the reports: all rows of version 0, the changes
    of a later one."""
    def stored(version: int, table: str) -> DataFrame:
        return read_table(spark, versions[version].tables_dir, table).withColumn("copies", F.lit(1).cast("long"))

    if n == 0:
        launches, cores, payloads = (stored(0, t) for t in ("launches", "launch_cores", "payloads"))
        return {"outcomes": _outcomes(launches), "flights": _flights(cores, launches),
                "entries": _entries(payloads)}
    launches, cores, payloads = (spark.read.parquet(f"{changes_dir}/{t}/version={n}")
                                 for t in ("launches", "launch_cores", "payloads"))
    # New flights less old ones: all present cores with the changed launches, and the changed
    # cores with the launches of before.
    flights = _flights(stored(n, "launch_cores"), launches).unionByName(
        _flights(cores, stored(n - 1, "launches")))
    return {"outcomes": _outcomes(launches), "flights": flights, "entries": _entries(payloads)}


def _reports(counts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four reports from the summed contributions of all versions up to one."""
    def total(name: str, keys: list[str], values: list[str]) -> DataFrame:
        return counts[name].groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values]).where(F.col(values[-1]) != 0)

    entries = total("entries", ["role", "token"], ["copies"])
    return {
        "failure_rate_by_year": total("outcomes", ["year"], ["failures", "successes", "total"])
        .withColumn("failure_rate_pct", pct_half_up("failures", "total")),
        "avg_days_between_core_reuses": mean_gap_days(
            total("flights", ["core_id", "date_unix"], ["copies"]), copies="copies"),
        **{f"top_{role}s": entries.where(F.col("role") == role).select(
            F.col("token").alias(role), F.col("copies").alias("payload_count"))
           for role in ("manufacturer", "customer")},
    }


def write_reports(spark: SparkSession, store_root: str, changes_dir: str, reports_dir: str) -> DataFrame:
    """Write the four standing reports of every version to ``<reports_dir>/<report>/version=<n>``, and
    return one row of headline figures per version.

    ``changes_dir`` holds the changes of all versions (``write_changes``). A version that left the
    tables as they were repeats the reports of the one before."""
    versions = committed_versions(StoreFiles(spark, store_root))
    changed = [n for n, v in enumerate(versions) if n == 0 or v.tables_dir != versions[n - 1].tables_dir]
    kinds = ("outcomes", "flights", "entries")
    in_parallel({(n, kind): partial(rows.write.mode("errorifexists").parquet,
                                    f"{reports_dir}/counts/{kind}/version={n}")
                 for n in changed for kind, rows in _contributions(spark, versions, changes_dir, n).items()})
    jobs = {}
    for n in range(len(versions)):
        counts = {kind: spark.read.parquet(*[f"{reports_dir}/counts/{kind}/version={m}"
                                             for m in changed if m <= n]) for kind in kinds}
        for name, report in _reports(counts).items():
            jobs[n, name] = partial(report.write.mode("errorifexists").parquet,
                                    f"{reports_dir}/{name}/version={n}")
    in_parallel(jobs)
    return _headlines(spark, versions, reports_dir)


def _headlines(spark: SparkSession, versions: list[Version], reports_dir: str) -> DataFrame:
    def per_version(report: str, *figures) -> DataFrame:
        return spark.read.parquet(f"{reports_dir}/{report}").groupBy(
            F.col("version").cast("long").alias("version")).agg(*figures)

    parts = [
        per_version("failure_rate_by_year", F.sum("failures").alias("failures"), F.sum("total").alias("total")),
        per_version("avg_days_between_core_reuses",
                    F.first("average_days_between_flights").alias("average_days_between_flights")),
        per_version("top_manufacturers", F.sum("payload_count").alias("manufacturer_entries")),
        per_version("top_customers", F.sum("payload_count").alias("customer_entries")),
    ]
    loads = spark.createDataFrame([(n, v.batch) for n, v in enumerate(versions)], "version bigint, batch bigint")
    joined = reduce(lambda a, b: a.join(b, "version", "left"), parts, loads).fillna(
        0, ["failures", "total", "manufacturer_entries", "customer_entries"])
    return joined.select("version", "batch", "failures", "total",
                         pct_half_up("failures", "total").alias("failure_rate_pct"),
                         "average_days_between_flights", "manufacturer_entries", "customer_entries")


def reports_after_each_load(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                            reports_dir: str | None = None) -> DataFrame:
    """Load all feed batches and show how each moved the headline figures of the standing reports:
    failures of completed launches, days between flights of a core, manufacturer and customer
    entries. All rows of the reports are written to ``reports_dir``, a new folder."""
    store_root = store_root or fresh_dir(spark, "registry-store")
    run_load(spark, tables_dir, tables_dir, store_root)
    changes_dir = fresh_dir(spark, "registry-changes")
    write_changes(spark, store_root, changes_dir)
    return write_reports(spark, store_root, changes_dir, reports_dir or fresh_dir(spark, "registry-reports"))
