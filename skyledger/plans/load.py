"""The load: merge the rocket, launch and payload feeds into the stored tables, batch by batch.

Batches apply in ascending number, each all or nothing, on the tables the previous batch left.
A batch with a launch record lacking id, name, flight number or upcoming flag, or a rocket record
lacking a name, is rejected whole. An applied batch merges rockets, then launches (with their
date rows and cores), then payloads, by the rules in ``skyledger.operators.merge``, and is
published as a new table version (see ``skyledger.sources.store``). A restart resumes at the
first batch without a committed version, so no batch applies twice. Records that come after their
batch was committed go to a table of late records.

All pending batches are merged in one set-based pass whose result records, for every row
version, the batches during which it is in the table; each batch's version is a filter of that
result. The pass is written to a history folder first, so lineage stays short and a lost executor
recomputes from stored files only. The folder stays, as it also tells what each batch changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import flatten, merge
from skyledger.operators.integrity import bad_batches
from skyledger.operators.merge import Feeds, Store
from skyledger.plans import reports
from skyledger.plans.ingest import feed_records
from skyledger.plans.upserts import PAYLOAD_LINK_REJECTS_SQL
from skyledger.schemas import FEED_NAMES, FEED_TABLES, struct_type
from skyledger.session import fresh_dir
from skyledger.sources import read_table
from skyledger.sources.store import (StoreFiles, StoreWriter, Version, committed_versions,
                                     late_entries, latest_version, new_version_dir)
from skyledger.sources.tables import table_path

TABLES = ("rockets", "launches", "launch_dates", "launch_cores", "payloads")
ENVELOPE = "feed string, batch bigint, seq bigint, record string"


def store_at(spark: SparkSession, tables_dir: str) -> Store:
    return Store(*[read_table(spark, tables_dir, t) for t in TABLES])


def _feeds(spark: SparkSession, feeds_dir: str) -> Feeds:
    return Feeds(*[read_table(spark, feeds_dir, t) for t in FEED_TABLES])


def write_table(df: DataFrame, path: str) -> None:
    # Every batch writes whole tables, most of them text, so the denser compression pays.
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def envelopes(feeds: Feeds) -> DataFrame:
    """The records of all feeds in one table: feed, batch, seq and the record as JSON text."""
    parts = [df.select(F.lit(feed).alias("feed"), "batch", "seq", F.to_json(F.struct("*")).alias("record"))
             for feed, df in zip(FEED_NAMES, (feeds.rocket_feed, feeds.launch_feed, feeds.payload_feed))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_load(spark: SparkSession, feeds_dir: str, initial_tables_dir: str | None,
             store_root: str) -> list[Version]:
    """Apply every feed batch not yet committed under ``store_root``, in ascending order.

    ``initial_tables_dir`` holds the tables before the first batch; tables that it lacks start
    empty, and so do all without such a folder. ``feeds_dir`` holds the three feed tables. Returns
    the committed version of every batch.
    """
    return run_load_feeds(spark, _feeds(spark, feeds_dir), initial_tables_dir, store_root)


def in_parallel(jobs: dict[str, Callable[[], object]], workers: int = 8) -> dict[str, object]:
    """Run independent Spark jobs from several threads, so their small stages share the cluster
    instead of queueing; return their results or raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(jobs)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in jobs.items()}
        return {name: future.result() for name, future in futures.items()}


def _count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


def write_counted(df: DataFrame, path: str) -> int:
    """Write a table and return its number of rows, counted while they are written."""
    seen = Observation()
    write_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    return seen.get["rows"]


def _initial_version(spark: SparkSession, tables_dir: str | None, store_root: str) -> Version:
    """The tables before the first batch; where some are missing, a copy with these empty."""
    present = {t for t in TABLES
               if tables_dir and StoreFiles(spark, tables_dir).exists(table_path(tables_dir, t))}
    if len(present) < len(TABLES):
        given, tables_dir = tables_dir, new_version_dir(store_root, 0)
        rows = in_parallel({t: partial(
            write_counted,
            read_table(spark, given, t) if t in present else spark.createDataFrame([], struct_type(t)),
            table_path(tables_dir, t)) for t in TABLES})
    else:
        rows = in_parallel({t: partial(_count, spark, table_path(tables_dir, t)) for t in TABLES})
    top = read_table(spark, tables_dir, "launch_cores").agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    return Version(None, "initial", tables_dir, top, rows=rows)


def _without_records(spark: SparkSession, rows: DataFrame, known: list[str]) -> DataFrame:
    """Envelopes that none of the tables of record keys at the ``known`` paths has."""
    for path in known:
        keys = spark.read.parquet(path).select("feed", "batch", F.col("seq").alias("_seq"))
        rows = rows.join(keys.withColumnsRenamed({"feed": "_feed", "batch": "_batch"}),
                         (F.col("feed") == F.col("_feed")) & (F.col("batch") == F.col("_batch"))
                         & F.col("seq").eqNullSafe(F.col("_seq")), "left_anti")
    return rows


def without_applied(spark: SparkSession, rows: DataFrame, store_root: str) -> DataFrame:
    """Envelopes of records that no committed batch was made of."""
    batches = {r.batch for r in rows.select("batch").distinct().collect()}
    known = {v.records for v in batch_versions(StoreFiles(spark, store_root)) if v.batch in batches}
    return _without_records(spark, rows, sorted(known))


def _set_late_aside(spark: SparkSession, writer: StoreWriter, feeds: Feeds,
                    fetched: dict[int, dict[str, int]]) -> None:
    """Write records that came after their batch was committed to a table of late records.

    ``fetched`` counts the records of the committed batches; only batches that have grown are read."""
    files = writer.files
    done = batch_versions(files)
    late = late_entries(files)
    accounted = {v.batch: sum(v.fetched.values()) for v in done}
    for _, records in late:
        for batch, n in records.items():
            accounted[batch] = accounted.get(batch, 0) + n
    more = {b: sum(n.values()) - accounted.get(b, 0) for b, n in fetched.items()}
    grown = {b: n for b, n in more.items() if n > 0}
    if not grown:
        return
    known = sorted({v.records for v in done if v.batch in grown}) + [path for path, _ in late]
    rows = _without_records(spark, envelopes(feeds).where(F.col("batch").isin(*grown)), known)
    path = f"{files.root}/late-{uuid.uuid4().hex[:12]}"
    write_table(rows, path)
    writer.commit_late(path, grown)


def late_records(spark: SparkSession, store_root: str) -> DataFrame:
    """Feed records that came after their batch was committed, so that no table holds them."""
    paths = [path for path, _ in late_entries(StoreFiles(spark, store_root))]
    return spark.read.schema(ENVELOPE).parquet(*paths) if paths else spark.createDataFrame([], ENVELOPE)


def run_load_feeds(spark: SparkSession, feeds: Feeds, initial_tables_dir: str | None,
                   store_root: str) -> list[Version]:
    """As ``run_load``, for feed records given as DataFrames (every batch in them is complete).

    The merge of all pending batches is computed once, as per-row ``[from, to)`` batch ranges
    (see ``skyledger.operators.merge``), and written to a history folder under the store root; each
    batch's version is then a filter of those tables. Versions are written concurrently but
    committed strictly in batch order, so a run stopped at any point resumes after its last
    committed batch and never exposes a later batch without the earlier ones.
    """
    files = StoreFiles(spark, store_root)
    writer = StoreWriter(files)
    current = latest_version(files)
    if current is None:
        current = _initial_version(spark, initial_tables_dir, files.root)
        writer.commit(current)
    # Batch numbers and per-batch figures are a few rows each; they drive the commit loop.
    records = feed_records(feeds.rocket_feed, feeds.launch_feed, feeds.payload_feed)
    fetched = {r["batch"]: {feed: r[feed] for feed in FEED_NAMES} for r in records.groupBy("batch").agg(
        *[F.count_if(F.col("feed") == feed).alias(feed) for feed in FEED_NAMES]).collect()}
    if current.batch is not None:
        last = current.batch
        _set_late_aside(spark, writer, feeds, {b: n for b, n in fetched.items() if b <= last})
        fetched = {b: n for b, n in fetched.items() if b > last}
        feeds = Feeds(*[f.where(F.col("batch") > last)
                        for f in (feeds.rocket_feed, feeds.launch_feed, feeds.payload_feed)])
    if not fetched:
        return batch_versions(files)
    rejected_batches = {r.batch for r in bad_batches(feeds.rocket_feed, feeds.launch_feed).collect()}
    # The numbers of the rejected batches are known, so no record has to be shuffled to leave them out.
    loadable = Feeds(*[f.where(~F.col("batch").isin(*rejected_batches))
                       for f in (feeds.rocket_feed, feeds.launch_feed, feeds.payload_feed)])
    token = uuid.uuid4().hex
    history, keys = f"{files.root}/history-{token}", f"{files.root}/records-{token}"
    write_table(envelopes(feeds).select("feed", "batch", "seq"), keys)
    merged, rejects, outcomes, marks = merge_pending(
        spark, store_at(spark, current.tables_dir), loadable, current.high_water, history)
    applied = sorted(set(fetched) - rejected_batches)
    out_dirs = {b: new_version_dir(files.root, b) for b in applied}
    writes = {}
    for b in applied:
        for name, (timeline, cols) in merged.items():
            writes[f"{b}/{name}"] = partial(write_counted, _rows_after(name, timeline, b).select(*cols),
                                            table_path(out_dirs[b], name))
        writes[f"{b}/payload_rejects"] = partial(
            write_table, rejects.where(F.col("batch") == b), f"{out_dirs[b]}/payload_rejects.parquet")
    written = in_parallel(writes)
    for b in sorted(fetched):
        if b in rejected_batches:
            current = replace(current, batch=b, status="rejected", payloads_accepted=None,
                              payloads_rejected=None, fetched=fetched[b], records=keys)
        else:
            accepted, rejected = outcomes.get(b, (0, 0))
            current = Version(b, "applied", out_dirs[b], max(current.high_water, marks.get(b, 0)),
                              accepted, rejected, fetched[b], {t: written[f"{b}/{t}"] for t in TABLES}, keys,
                              current.corrections, history)
        writer.commit(current)
    return batch_versions(files)


def _rows_after(table: str, timeline: DataFrame, batch: int) -> DataFrame:
    return merge.payloads_as_of(timeline, batch) if table == "payloads" else merge.as_of(timeline, batch)


def touched_rows(spark: SparkSession, version: Version, table: str) -> tuple[DataFrame, DataFrame]:
    """The rows of a table that a batch removed or altered, as they were before it, and those that it
    added or altered, as they are after it. Rows that it left alone are in neither."""
    timeline, columns = timelines(spark, version.history, [table])[table]
    there = [F.col("_from"), F.col("_to"), *([F.col("_clear_from")] if table == "payloads" else [])]
    touched = timeline.where(F.array_contains(F.array(*there), F.lit(version.batch).cast("long")))
    before, after = (_rows_after(table, touched, b).select(*columns) for b in (version.batch - 1, version.batch))
    return before, after


def batch_versions(files: StoreFiles) -> list[Version]:
    """The version that each batch committed, in ascending order; corrections are left out."""
    return [v for v in committed_versions(files) if v.status in ("applied", "rejected")]


def merge_launches(spark: SparkSession, store: Store, feeds: Feeds, high_water: int,
                   work: str) -> dict[int, int]:
    """Merge rockets, launches with their dates and cores, and say which payload records apply.

    The timelines and the classified payload records are written under ``work`` (written tables cut
    the lineage and survive lost executors). Returns ``{batch: highest core id issued up to that batch}``."""
    def path(name: str) -> str:
        return f"{work}/{name}"

    in_parallel({
        "launch_history": lambda: write_table(merge.launch_history(store, feeds),
                                         path("launch_history")),
        "rockets": lambda: write_table(merge.two_key_timeline(merge.conflict_history(
            merge.rocket_candidates(store, feeds))).select(*flatten.ROCKET_COLUMNS, "_from", "_to"),
            path("rockets")),
        "launch_dates": lambda: write_table(merge.launch_dates_timeline(store, feeds).select(
            *flatten.DATE_COLUMNS, "_from", "_to"), path("launch_dates")),
    })
    history = spark.read.parquet(path("launch_history"))
    in_parallel({
        "classified": lambda: write_table(merge.classify_payload_records(history, feeds), path("classified")),
        "launch_cores": lambda: write_table(merge.cores_timeline(history, store, high_water),
                                       path("launch_cores")),
    })
    issued = {r._from: r.top for r in spark.read.parquet(path("launch_cores")).where(F.col("_from") > 0)
              .groupBy("_from").agg(F.max("id").alias("top")).collect()}
    marks, running = {}, high_water
    for b in sorted(issued):
        running = max(running, issued[b])
        marks[b] = running
    return marks


def skipped_records(classified: DataFrame) -> DataFrame:
    """The payload records that do not apply, with the reason."""
    return classified.where(F.col("_reason").isNotNull()).select(
        F.col("_seq").alias("seq"), F.col("_batch").alias("batch"),
        F.col("id").alias("payload_id"), "launch_id", F.col("_reason").alias("reason"))


def merge_pending(spark: SparkSession, store: Store, feeds: Feeds, high_water: int, work: str):
    """Merge every loadable pending batch at once and write the per-table timelines under ``work``.

    Returns ``{table: (timeline, columns)}``, the payload rejects, ``{batch: (payloads accepted,
    rejected)}`` and ``{batch: highest core id issued up to that batch}``.
    """
    marks = merge_launches(spark, store, feeds, high_water, work)
    history, classified = (spark.read.parquet(f"{work}/{name}") for name in ("launch_history", "classified"))
    in_parallel({
        "payloads": lambda: write_table(merge.payloads_timeline(store, history, classified).select(
            *flatten.PAYLOAD_COLUMNS, "_from", "_to", "_clear_from"), f"{work}/payloads"),
        "payload_rejects": lambda: write_table(skipped_records(classified), f"{work}/payload_rejects"),
    })
    outcomes = {r._batch: (r.accepted, r.rejected) for r in classified.groupBy("_batch").agg(
        F.count_if(F.col("_reason").isNull()).alias("accepted"),
        F.count_if(F.col("_reason").isNotNull()).alias("rejected")).collect()}
    return timelines(spark, work, TABLES), spark.read.parquet(f"{work}/payload_rejects"), outcomes, marks


def timelines(spark: SparkSession, folder: str, tables: Iterable[str]
              ) -> dict[str, tuple[DataFrame, tuple[str, ...]]]:
    """The timelines that a merge wrote, with the columns of their tables."""
    columns = {"rockets": flatten.ROCKET_COLUMNS, "launches": flatten.LAUNCH_COLUMNS,
               "launch_dates": flatten.DATE_COLUMNS, "launch_cores": ("id", *flatten.CORE_COLUMNS),
               "payloads": flatten.PAYLOAD_COLUMNS}
    rows = lambda name: merge.two_key_timeline(spark.read.parquet(f"{folder}/launch_history")) \
        if name == "launches" else spark.read.parquet(f"{folder}/{name}")
    return {name: (rows(name), columns[name]) for name in tables}


def batch_summary(spark: SparkSession, versions: list[Version]) -> DataFrame:
    """Per batch: status, records fetched per feed (every record counted) and payload outcomes."""
    return spark.createDataFrame(
        [(v.batch, v.status, *[v.fetched[feed] for feed in FEED_NAMES], v.payloads_accepted,
          v.payloads_rejected) for v in versions],
        "batch bigint, status string, rockets_fetched bigint, launches_fetched bigint, "
        "payloads_fetched bigint, payloads_accepted bigint, payloads_rejected bigint").orderBy("batch")


def with_child_counts(spark: SparkSession, tables_dir: str, launches: DataFrame) -> DataFrame:
    """``launches`` (with ``id``) and how many ``cores`` and linked ``payloads`` rows each has."""
    for table, name in (("launch_cores", "cores"), ("payloads", "payloads")):
        counts = (read_table(spark, tables_dir, table).where(F.col("launch_id").isNotNull())
                  .groupBy(F.col("launch_id").alias("id")).agg(F.count(F.lit(1)).alias(name)))
        launches = launches.join(counts, "id", "left").fillna(0, [name])
    return launches


def load_feeds(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load every feed batch of ``tables_dir`` onto its stored tables, and report per batch what was
    fetched, applied and rejected.

    With a ``store_root`` the load goes on after the last batch committed there; without one it
    fills a new store under the shared scratch folder."""
    return batch_summary(spark, run_load(spark, tables_dir, tables_dir,
                                         store_root or fresh_dir(spark, "registry-store")))


def store_versions(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The committed versions of the stored tables after a load of all batches: the initial tables,
    then one version per batch, with the rows of each table and the greatest core id given out."""
    store_root = store_root or fresh_dir(spark, "registry-store")
    run_load(spark, tables_dir, tables_dir, store_root)
    return spark.createDataFrame(
        [(number, v.batch, v.status, *[v.rows[t] for t in TABLES], v.high_water)
         for number, v in enumerate(committed_versions(StoreFiles(spark, store_root)))],
        "version bigint, batch bigint, status string, rocket_rows bigint, launch_rows bigint, "
        "launch_date_rows bigint, core_rows bigint, payload_rows bigint, core_id_high_water bigint")


def refresh_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all feed batches, then run the four standing reports on the new tables.

    The result is one long table: ``report``, ``label`` (year, token or NULL), ``count`` and
    ``value`` (failure percentage, mean days or entry count)."""
    store_root = fresh_dir(spark, "registry-store")
    versions = run_load(spark, tables_dir, tables_dir, store_root)
    current = versions[-1].tables_dir if versions else tables_dir
    q1 = reports.failure_rate_by_year(spark, current).select(
        F.lit("failure_rate_by_year").alias("report"), F.col("year").cast("string").alias("label"),
        F.col("total").alias("count"), F.col("failure_rate_pct").alias("value"))
    q2 = reports.avg_days_between_core_reuses(spark, current).select(
        F.lit("avg_days_between_core_reuses").alias("report"), F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("long").alias("count"), F.col("average_days_between_flights").alias("value"))
    q3 = reports.top_manufacturers_25(spark, current).select(
        F.lit("top_manufacturers").alias("report"), F.col("manufacturer").alias("label"),
        F.col("payload_count").alias("count"), F.col("rank").cast("double").alias("value"))
    q4 = reports.top_customers_25(spark, current).select(
        F.lit("top_customers").alias("report"), F.col("customer").alias("label"),
        F.col("payload_count").alias("count"), F.col("rank").cast("double").alias("value"))
    return q1.unionByName(q2).unionByName(q3).unionByName(q4)


LOAD_FEEDS_SQL = f"""
WITH bad AS (
  SELECT batch FROM launch_feed
  WHERE id IS NULL OR name IS NULL OR flight_number IS NULL OR upcoming IS NULL
  UNION SELECT batch FROM rocket_feed WHERE name IS NULL
),
records AS (
  SELECT 'rockets' AS feed, batch FROM rocket_feed
  UNION ALL SELECT 'launches', batch FROM launch_feed
  UNION ALL SELECT 'payloads', batch FROM payload_feed
),
fetched AS (
  SELECT batch, count(*) FILTER (WHERE feed = 'rockets') AS rockets_fetched,
         count(*) FILTER (WHERE feed = 'launches') AS launches_fetched,
         count(*) FILTER (WHERE feed = 'payloads') AS payloads_fetched
  FROM records GROUP BY batch
),
rejected AS (SELECT batch, count(*) AS n FROM ({PAYLOAD_LINK_REJECTS_SQL}) AS r GROUP BY batch)
SELECT f.batch, CASE WHEN f.batch IN (SELECT batch FROM bad) THEN 'rejected' ELSE 'applied' END AS status,
       f.rockets_fetched, f.launches_fetched, f.payloads_fetched,
       CASE WHEN f.batch NOT IN (SELECT batch FROM bad) THEN f.payloads_fetched - coalesce(r.n, 0) END
         AS payloads_accepted,
       CASE WHEN f.batch NOT IN (SELECT batch FROM bad) THEN coalesce(r.n, 0) END AS payloads_rejected
FROM fetched AS f LEFT JOIN rejected AS r ON r.batch = f.batch
ORDER BY f.batch
"""
