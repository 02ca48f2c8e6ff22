"""Streaming jobs over the feeds and the landed lines.

Every job has two layers: a function that starts the streaming query on given source streams and
a state folder (checkpoint plus outputs), and a function of ``(spark, tables_dir)`` that runs it to
the end of the available input (``availableNow``) under a fresh folder in the shared scratch root
and returns the final result. Restarting a query on the same state folder resumes from its
checkpoint, and a micro-batch that Spark repeats after a failure is never counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.columns import date_parts, is_blank, normalize_token, pct_half_up
from skyledger.operators.merge import Feeds
from skyledger.plans import load
from skyledger.plans.sql_snippets import pct_sql
from skyledger.schemas import FEED_NAMES, FEED_TABLES, struct_type
from skyledger.session import fresh_dir
from skyledger.sources import stream_table
from skyledger.sources.landed import classify_lines, typed_records
from skyledger.sources.store import StoreFiles, Version, latest_version
from skyledger.streaming.outputs import add_rows, newest_rows, written_rows

LATE_AFTER_SECONDS = 48 * 3600
#: Below every batch number.
NO_BATCH = -(2 ** 63)
BATCH_MAX_SCHEMA = "feed string, batch bigint, max_fetched timestamp_ntz"
HELD_SCHEMA = "feed string, seq bigint, batch bigint, fetched_at timestamp_ntz"
DAILY_SCHEMA = "feed string, day date, records bigint"
LATE_SCHEMA = "feed string, seq bigint, batch bigint, fetched_at timestamp_ntz, watermark timestamp_ntz"
QUARANTINE_SCHEMA = "line_id bigint, feed string, batch bigint, file string, status string, body string"


def _start(df: DataFrame, state_root: str, handler, mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(handler)
              .option("checkpointLocation", f"{state_root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Current version of every launch id -------------------------------------------------------------

LATEST_SCHEMA = ("id string, seq bigint, batch bigint, name string, date_unix bigint, "
                 "upcoming boolean, success boolean, versions bigint")


def start_latest_launches(spark: SparkSession, launch_stream: DataFrame, state_root: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the record with the greatest seq per non-null launch id, and its version count.

    A streaming aggregation holds one state row per id; each micro-batch adds a row for every id it
    changed, and the newest row of an id counts."""
    current = F.max_by(F.struct("seq", "batch", "name", "date_unix", "upcoming", "success"), "seq")
    agg = (launch_stream.where(F.col("id").isNotNull()).groupBy("id")
           .agg(current.alias("c"), F.count(F.lit(1)).alias("versions")))

    def handle(batch_df: DataFrame, micro_batch: int) -> None:
        add_rows(batch_df.select("id", "c.*", "versions"), state_root, "latest", micro_batch)

    return _start(agg, state_root, handle, mode="update", available_now=available_now)


def latest_launches_table(spark: SparkSession, state_root: str) -> DataFrame:
    return newest_rows(spark, state_root, "latest", LATEST_SCHEMA, "id")


def stream_latest_launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every launch id from the launch feed stream."""
    root = fresh_dir(spark, "stream-latest-launches")
    _run_to_end(start_latest_launches(spark, stream_table(spark, tables_dir, "launch_feed"), root))
    return latest_launches_table(spark, root)


# Yearly failure report over the current launch records ------------------------------------------

OUTCOME_SCHEMA = "id string, year int, success boolean"


def start_failure_rate_by_year(spark: SparkSession, launch_stream: DataFrame, state_root: str,
                               available_now: bool = True) -> StreamingQuery:
    """Keep the year and outcome of the newest record per launch id.

    A launch that is upcoming or has no outcome keeps a row without one, so that it takes back what
    an earlier record said. Each micro-batch writes only the launches it changed."""
    year, _, _ = date_parts(F.col("date_utc"), F.col("date_precision"))
    outcome = F.when(F.col("upcoming") == F.lit(False), F.col("success"))
    newest = (launch_stream.where(F.col("id").isNotNull())
              .select("id", "seq", F.struct(year.alias("year"), outcome.alias("success")).alias("outcome"))
              .groupBy("id").agg(F.max_by("outcome", "seq").alias("outcome")))

    def handle(batch_df: DataFrame, micro_batch: int) -> None:
        add_rows(batch_df.select("id", "outcome.*"), state_root, "outcomes", micro_batch)

    return _start(newest, state_root, handle, mode="update", available_now=available_now)


def failure_rate_table(spark: SparkSession, state_root: str) -> DataFrame:
    outcomes = newest_rows(spark, state_root, "outcomes", OUTCOME_SCHEMA, "id")
    per_year = outcomes.where(F.col("success").isNotNull()).groupBy("year").agg(
        F.count_if(~F.col("success")).alias("failures"), F.count_if("success").alias("successes"),
        F.count(F.lit(1)).alias("total"))
    return per_year.withColumn("failure_rate_pct", pct_half_up("failures", "total")) \
        .orderBy(F.asc_nulls_first("year"))


def stream_failure_rate_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly failure report kept current over the launch feed stream."""
    root = fresh_dir(spark, "stream-failure-rate")
    _run_to_end(start_failure_rate_by_year(spark, stream_table(spark, tables_dir, "launch_feed"), root))
    return failure_rate_table(spark, root)


# Running manufacturer counts ---------------------------------------------------------------------

def start_manufacturer_counts(spark: SparkSession, payload_stream: DataFrame, state_root: str,
                              available_now: bool = True) -> StreamingQuery:
    """Running count of normalized manufacturer entries over every payload record."""
    tokens = (payload_stream.select(F.explode("manufacturers").alias("m"))
              .where(F.col("m").isNotNull() & ~is_blank(F.col("m")))
              .select(normalize_token(F.col("m")).alias("manufacturer")))
    counts = tokens.groupBy("manufacturer").agg(F.count(F.lit(1)).alias("payload_count"))

    def handle(batch_df: DataFrame, micro_batch: int) -> None:
        add_rows(batch_df, state_root, "counts", micro_batch)

    return _start(counts, state_root, handle, mode="update", available_now=available_now)


def manufacturer_counts_table(spark: SparkSession, state_root: str) -> DataFrame:
    return newest_rows(spark, state_root, "counts", "manufacturer string, payload_count bigint",
                       "manufacturer")


def stream_manufacturer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of manufacturer entries over the payload feed stream."""
    root = fresh_dir(spark, "stream-manufacturers")
    _run_to_end(start_manufacturer_counts(spark, stream_table(spark, tables_dir, "payload_feed"), root))
    return manufacturer_counts_table(spark, root)


# Daily fetch counts with late records dropped ----------------------------------------------------

def _complete_below(batch_max: DataFrame) -> int:
    """The batch number below which both feeds have delivered everything (they arrive in order)."""
    newest = batch_max.groupBy("feed").agg(F.max("batch").alias("batch")).collect()
    return min(r.batch for r in newest) if len(newest) == 2 else NO_BATCH


def _judge(records: DataFrame, batch_max: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily counts of the records that came in time, and the late records."""
    # A running maximum over the per-batch table (one row per batch number).
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = batch_max.groupBy("batch").agg(F.max("max_fetched").alias("max_fetched")).select(
        "batch", (F.max("max_fetched").over(earlier)
                  - F.expr(f"INTERVAL {LATE_AFTER_SECONDS} SECONDS")).alias("watermark"))
    judged = records.join(marks, "batch", "left").withColumn(
        "late", F.coalesce(F.col("fetched_at") < F.col("watermark"), F.lit(False)))
    kept = judged.where(~F.col("late")).groupBy("feed", F.to_date("fetched_at").alias("day")) \
        .agg(F.count(F.lit(1)).alias("records"))
    return kept, judged.where("late").select("feed", "seq", "batch", "fetched_at", "watermark")


def start_daily_fetch_counts(spark: SparkSession, launch_stream: DataFrame, payload_stream: DataFrame,
                             state_root: str, available_now: bool = True) -> StreamingQuery:
    """Daily record counts per feed by fetch time, dropping records that arrive too late.

    Batches arrive in ascending order. The watermark of batch b is the latest fetch time of any
    launch or payload record of an earlier batch, minus 48 hours; a record fetched before its
    batch's watermark is late. Records are held until both feeds have gone past their batch, when
    that watermark is final, so the counts never depend on how files were grouped into
    micro-batches. Late records go to a side table. Each micro-batch hands on what is still held and
    the latest fetch times so far, which it writes last: readers go by the last one that is complete."""
    records = (launch_stream.select(F.lit("launches").alias("feed"), "seq", "batch", "fetched_at")
               .unionByName(payload_stream.select(F.lit("payloads").alias("feed"), "seq", "batch", "fetched_at")))

    def handle(batch_df: DataFrame, micro_batch: int) -> None:
        batch_df.persist()
        held, before = _held_after(spark, state_root, micro_batch - 1)
        seen = (before.unionByName(batch_df.groupBy("feed", "batch").agg(F.max("fetched_at").alias("max_fetched")))
                .groupBy("feed", "batch").agg(F.max("max_fetched").alias("max_fetched")))
        complete = _complete_below(seen)
        held = held.unionByName(batch_df)
        kept, late = _judge(held.where(F.col("batch") < complete), seen)
        add_rows(kept, state_root, "counts", micro_batch)
        add_rows(late, state_root, "late", micro_batch)
        add_rows(held.where(F.col("batch") >= complete), state_root, "held", micro_batch)
        add_rows(seen.coalesce(1), state_root, "batch_max", micro_batch)
        batch_df.unpersist()

    return _start(records, state_root, handle, available_now=available_now)


def _held_after(spark: SparkSession, state_root: str, micro_batch: int) -> tuple[DataFrame, DataFrame]:
    """The records held after a micro-batch, and the latest fetch time per feed and batch by then."""
    held, seen = (written_rows(spark, state_root, table, schema)
                  .where(F.col("micro_batch") == micro_batch).drop("micro_batch")
                  for table, schema in (("held", HELD_SCHEMA), ("batch_max", BATCH_MAX_SCHEMA)))
    return held, seen


def _last_complete(spark: SparkSession, state_root: str) -> int:
    rows = written_rows(spark, state_root, "batch_max", BATCH_MAX_SCHEMA)
    return rows.agg(F.coalesce(F.max("micro_batch"), F.lit(-1))).first()[0]


def daily_fetch_counts_table(spark: SparkSession, state_root: str) -> DataFrame:
    """Daily counts so far; records still held are judged by what has arrived."""
    last = _last_complete(spark, state_root)
    counts = written_rows(spark, state_root, "counts", DAILY_SCHEMA).where(F.col("micro_batch") <= last) \
        .drop("micro_batch").unionByName(_judge(*_held_after(spark, state_root, last))[0])
    return counts.groupBy("feed", "day").agg(F.sum("records").cast("long").alias("records"))


def late_records_table(spark: SparkSession, state_root: str) -> DataFrame:
    """Records that came too late to be counted."""
    last = _last_complete(spark, state_root)
    return written_rows(spark, state_root, "late", LATE_SCHEMA).where(F.col("micro_batch") <= last) \
        .drop("micro_batch").unionByName(_judge(*_held_after(spark, state_root, last))[1])


def stream_daily_fetch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily launch and payload record counts by fetch time, late records dropped."""
    root = fresh_dir(spark, "stream-daily-fetch")
    _run_to_end(start_daily_fetch_counts(spark, stream_table(spark, tables_dir, "launch_feed"),
                                         stream_table(spark, tables_dir, "payload_feed"), root))
    return daily_fetch_counts_table(spark, root)


# Landed lines with a quarantine ------------------------------------------------------------------

def start_feed_lines_quarantine(spark: SparkSession, line_stream: DataFrame, state_root: str,
                                available_now: bool = True) -> list[StreamingQuery]:
    """Classify landed lines as they arrive; usable lines become typed feed records and every
    other line goes to the quarantine with its status.

    The quarantine and each feed table have a streaming query of their own with Spark's file sink,
    which commits every micro-batch once."""
    classified = classify_lines(line_stream)
    outputs = {"quarantine": classified.where(F.col("status") != "ok").select(
        "line_id", "feed", "batch", "file", "status", "body")}
    outputs.update({table: typed_records(classified, feed) for feed, table in FEED_NAMES.items()})
    queries = []
    for table, rows in outputs.items():
        writer = (rows.writeStream.format("parquet").option("path", f"{state_root}/{table}")
                  .option("checkpointLocation", f"{state_root}/checkpoint/{table}"))
        queries.append((writer.trigger(availableNow=True) if available_now else writer).start())
    return queries


def quarantine_table(spark: SparkSession, state_root: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{state_root}/quarantine") \
        .select("line_id", "feed", "batch", "file", "status")


def stream_feed_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unusable landed line, diverted to the quarantine as the lines stream in."""
    root = fresh_dir(spark, "stream-quarantine")
    for query in start_feed_lines_quarantine(spark, stream_table(spark, tables_dir, "feed_lines"), root):
        _run_to_end(query)
    return quarantine_table(spark, root)


# The continuous load -----------------------------------------------------------------------------

def staged_feeds(staged: DataFrame) -> Feeds:
    """Staged envelopes back as the three typed feeds."""
    parts = []
    for feed, table in FEED_NAMES.items():
        schema = struct_type(table)
        parts.append(staged.where(F.col("feed") == feed)
                     .select(F.from_json("record", schema).alias("r")).select("r.*").to(schema))
    return Feeds(*parts)


def complete_batches(staged: DataFrame, end_of_input: bool) -> DataFrame:
    """Batch numbers whose records have all arrived: every feed has already delivered a later
    batch (feeds arrive in batch order), or the input has ended."""
    if end_of_input:
        return staged.select("batch").distinct()
    frontier = staged.groupBy("feed").agg(F.max("batch").alias("m"))
    bound = frontier.agg(F.when(F.count(F.lit(1)) == len(FEED_NAMES), F.min("m"))).scalar()
    return staged.select("batch").distinct().where(F.col("batch") < bound)


def _last_committed(spark: SparkSession, store_root: str) -> int:
    version = latest_version(StoreFiles(spark, store_root))
    return NO_BATCH if version is None or version.batch is None else version.batch


def _apply_complete(spark: SparkSession, staged: DataFrame, tables_dir: str | None, store_root: str,
                    end_of_input: bool) -> list[Version]:
    staged = staged.select("feed", "batch", "seq", "record").distinct() \
        .where(F.col("batch") > _last_committed(spark, store_root))
    ready = staged.join(complete_batches(staged, end_of_input), "batch", "left_semi")
    return load.run_load_feeds(spark, staged_feeds(ready), tables_dir, store_root)


def start_load_feeds(spark: SparkSession, streams: dict[str, DataFrame], tables_dir: str | None,
                     state_root: str, available_now: bool = True) -> StreamingQuery:
    """Stage feed records as they arrive and apply every complete batch, in ascending order, to
    the versioned store under ``state_root/store`` (the tables of ``tables_dir`` are the start).

    Each micro-batch hands the records of incomplete batches on to the next one. Records that arrive
    after their batch was committed go to a table of late records."""
    store_root = f"{state_root}/store"

    def handle(batch_df: DataFrame, micro_batch: int) -> None:
        last = _last_committed(spark, store_root)
        held = _staged(spark, state_root).where(F.col("micro_batch") == micro_batch - 1).drop("micro_batch")
        add_rows(held.unionByName(batch_df).where(F.col("batch") > last), state_root, "staged", micro_batch)
        # A repeated micro-batch may find its own records applied already: these are not late.
        add_rows(load.without_applied(spark, batch_df.where(F.col("batch") <= last), store_root),
                 state_root, "late", micro_batch)
        staged = _staged(spark, state_root).where(F.col("micro_batch") == micro_batch)
        _apply_complete(spark, staged, tables_dir, store_root, end_of_input=False)

    return _start(load.envelopes(Feeds(*[streams[t] for t in FEED_TABLES])), state_root, handle,
                  available_now=available_now)


def _staged(spark: SparkSession, state_root: str) -> DataFrame:
    return written_rows(spark, state_root, "staged", load.ENVELOPE)


def late_feed_records(spark: SparkSession, state_root: str) -> DataFrame:
    """Feed records that arrived after their batch was committed, so that no table holds them."""
    return written_rows(spark, state_root, "late", load.ENVELOPE).drop("micro_batch")


def finish_load(spark: SparkSession, tables_dir: str | None, state_root: str) -> DataFrame:
    """Apply the batches still held once the input has ended, and report per batch."""
    return load.batch_summary(spark, _apply_complete(spark, _staged(spark, state_root), tables_dir,
                                                     f"{state_root}/store", end_of_input=True))


def stream_load_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the feed load continuously over the three feed streams and report per batch."""
    root = fresh_dir(spark, "stream-load")
    streams = {t: stream_table(spark, tables_dir, t) for t in FEED_TABLES}
    _run_to_end(start_load_feeds(spark, streams, tables_dir, root))
    return finish_load(spark, tables_dir, root)



# What each streaming job holds once the whole input has arrived, stated in DuckDB SQL.

STREAM_LATEST_LAUNCHES_SQL = """
SELECT id, max(seq) AS seq, arg_max(batch, seq) AS batch, arg_max_null(name, seq) AS name,
       arg_max_null(date_unix, seq) AS date_unix, arg_max_null(upcoming, seq) AS upcoming,
       arg_max_null(success, seq) AS success, count(*) AS versions
FROM launch_feed WHERE id IS NOT NULL GROUP BY id
"""

STREAM_FAILURE_RATE_BY_YEAR_SQL = f"""
WITH cur AS (
  SELECT * FROM launch_feed WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), y AS (
  SELECT CASE WHEN regexp_matches(date_utc, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN CAST(substr(date_utc, 1, 4) AS INTEGER) END AS year, success
  FROM cur WHERE upcoming = false AND success IS NOT NULL
)
SELECT year, count(*) FILTER (WHERE NOT success) AS failures,
       count(*) FILTER (WHERE success) AS successes, count(*) AS total,
       {pct_sql("count(*) FILTER (WHERE NOT success)", "count(*)")} AS failure_rate_pct
FROM y GROUP BY year ORDER BY year NULLS FIRST
"""

STREAM_MANUFACTURER_COUNTS_SQL = """
SELECT trim(translate(m, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS manufacturer,
       count(*) AS payload_count
FROM (SELECT unnest(manufacturers) AS m FROM payload_feed)
WHERE m IS NOT NULL AND trim(m, ' ') <> ''
GROUP BY 1
"""

STREAM_DAILY_FETCH_COUNTS_SQL = f"""
WITH r AS (
  SELECT 'launches' AS feed, batch, fetched_at FROM launch_feed
  UNION ALL SELECT 'payloads', batch, fetched_at FROM payload_feed
), marks AS (
  SELECT batch, max(max(fetched_at)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - INTERVAL {LATE_AFTER_SECONDS} SECOND AS watermark
  FROM r GROUP BY batch
)
SELECT r.feed, CAST(r.fetched_at AS DATE) AS day, count(*) AS records
FROM r JOIN marks USING (batch)
WHERE marks.watermark IS NULL OR r.fetched_at >= marks.watermark
GROUP BY 1, 2
"""
