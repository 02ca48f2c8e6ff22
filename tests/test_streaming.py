"""Streaming jobs: feeds land one file per batch, the stream stops midway and restarts on the
same state folder, and the final result must equal the batch computation."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.plans import landing, load, upserts
from skyledger.schemas import FEED_TABLES
from skyledger.session import fresh_dir
from skyledger.sources import read_table, stream_table
from skyledger.streaming import jobs
from tests.oracle import assert_same_rows, duck, rows_of, sort_key


def land(src_dir: str, dest: str, table: str, batches) -> None:
    """Copy the given batches of a table into ``dest/<table>.parquet/``, one file per batch."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    folder = os.path.join(dest, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    batch = data.column("batch").to_pylist()
    for b in batches:
        idx = [i for i, x in enumerate(batch) if x == b]
        pq.write_table(data.take(idx), os.path.join(folder, f"batch-{b:04d}.parquet"))


def run_in_two_parts(spark, small_dir, tmp_path, tables, start):
    """Land batches 1-2, run to the end of input, land 3-5, run again on the same state."""
    landing_dir = str(tmp_path / "landing")
    root = fresh_dir(spark, "test-stream")
    for part in ((1, 2), (3, 4, 5)):
        for t in tables:
            land(small_dir, landing_dir, t, part)
        streams = [stream_table(spark, landing_dir, t, max_files_per_trigger=1) for t in tables]
        started = start(spark, *streams, root)
        for q in started if isinstance(started, list) else [started]:
            q.awaitTermination()
            assert q.exception() is None
    return root


def test_latest_launches(spark, small_dir, tmp_path):
    root = run_in_two_parts(spark, small_dir, tmp_path, ["launch_feed"], jobs.start_latest_launches)
    got = jobs.latest_launches_table(spark, root)
    want = duck(small_dir, """
        SELECT id, arg_max(seq, seq) AS seq, arg_max(batch, seq) AS batch, arg_max(name, seq) AS name,
               arg_max_null(date_unix, seq) AS date_unix, arg_max_null(upcoming, seq) AS upcoming,
               arg_max_null(success, seq) AS success, count(*) AS versions
        FROM launch_feed WHERE id IS NOT NULL GROUP BY id""")
    assert_same_rows(got.select(*want.columns), want)


def test_failure_rate_by_year(spark, small_dir, tmp_path):
    root = run_in_two_parts(spark, small_dir, tmp_path, ["launch_feed"], jobs.start_failure_rate_by_year)
    got = jobs.failure_rate_table(spark, root)
    from skyledger.plans.sql_snippets import pct_sql
    want = duck(small_dir, f"""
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
        FROM y GROUP BY year""")
    assert_same_rows(got, want)


def test_manufacturer_counts(spark, small_dir, tmp_path):
    root = run_in_two_parts(spark, small_dir, tmp_path, ["payload_feed"], jobs.start_manufacturer_counts)
    got = jobs.manufacturer_counts_table(spark, root)
    want = duck(small_dir, """
        SELECT trim(translate(m, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS manufacturer,
               count(*) AS payload_count
        FROM (SELECT unnest(manufacturers) AS m FROM payload_feed)
        WHERE m IS NOT NULL AND trim(m, ' ') <> '' GROUP BY 1""")
    assert_same_rows(got, want)


def test_daily_fetch_counts(spark, small_dir, tmp_path):
    root = run_in_two_parts(spark, small_dir, tmp_path, ["launch_feed", "payload_feed"],
                            jobs.start_daily_fetch_counts)
    got = jobs.daily_fetch_counts_table(spark, root)
    frames = []
    for feed, table in (("launches", "launch_feed"), ("payloads", "payload_feed")):
        pdf = pd.read_parquet(os.path.join(small_dir, f"{table}.parquet"), columns=["batch", "fetched_at"])
        pdf["feed"] = feed
        frames.append(pdf)
    allr = pd.concat(frames)
    top = allr.groupby("batch")["fetched_at"].max().sort_index()
    marks = {b: top[top.index < b].max() - pd.Timedelta(hours=48) for b in top.index}
    late = allr.apply(lambda r: (r.batch in marks and not pd.isna(marks[r.batch])
                                 and r.fetched_at < marks[r.batch]), axis=1)
    kept = allr[~late].assign(day=lambda d: d.fetched_at.dt.date)
    want = kept.groupby(["feed", "day"]).size().reset_index(name="records")
    assert_same_rows(got, want)
    assert jobs.late_records_table(spark, root).count() == int(late.sum())


def test_daily_counts_do_not_depend_on_how_files_arrive(spark, tmp_path):
    # Made-up records: the launch record of batch 3 is late only by the payload record of batch 2,
    # which lands three micro-batches after it.
    landing_dir = str(tmp_path / "landing")
    days = {"launch_feed": [(1, 1), (2, 1), (3, 2)], "payload_feed": [(1, 1), (1, 1), (1, 1), (1, 1), (2, 9)]}
    for table, files in days.items():
        for i, (batch, day) in enumerate(files):
            row = spark.createDataFrame([(i, batch, f"2024-01-{day:02d} 00:00:00")], "seq long, batch long, t string")
            row.select("seq", "batch", F.col("t").cast("timestamp_ntz").alias("fetched_at")).coalesce(1) \
                .write.mode("append").parquet(f"{landing_dir}/{table}.parquet")
    results = []
    for files_each in (1, None):
        root = fresh_dir(spark, "test-stream")
        jobs.start_daily_fetch_counts(spark, *[stream_table(spark, landing_dir, t, files_each) for t in days],
                                      root).awaitTermination()
        results.append((sorted(map(tuple, jobs.daily_fetch_counts_table(spark, root).collect()), key=str),
                        [(r.feed, r.batch) for r in jobs.late_records_table(spark, root).collect()]))
    assert results[0] == results[1]
    assert results[0][1] == [("launches", 3)]


def test_quarantine(spark, small_dir, tmp_path):
    root = run_in_two_parts(spark, small_dir, tmp_path, ["feed_lines"], jobs.start_feed_lines_quarantine)
    got = jobs.quarantine_table(spark, root)
    want = landing.parse_feed_lines(spark, small_dir).where("status <> 'ok'").join(
        read_table(spark, small_dir, "feed_lines").select("line_id", "file"), "line_id").select(
        "line_id", "feed", "batch", "file", "status")
    assert sorted(rows_of(got.toPandas(), got.columns), key=sort_key) == \
        sorted(rows_of(want.toPandas(), want.columns), key=sort_key)


def test_load_feeds_stream(spark, small_dir, tmp_path):
    tables = ["rocket_feed", "launch_feed", "payload_feed"]
    landing_dir = str(tmp_path / "landing")
    root = fresh_dir(spark, "test-stream-load")
    for part in ((1, 2), (3, 4, 5)):
        for t in tables:
            land(small_dir, landing_dir, t, part)
        streams = {t: stream_table(spark, landing_dir, t, max_files_per_trigger=1) for t in tables}
        q = jobs.start_load_feeds(spark, streams, small_dir, root)
        q.awaitTermination()
        assert q.exception() is None
    summary = jobs.finish_load(spark, small_dir, root)
    want = load.load_feeds(spark, small_dir)
    assert sorted(rows_of(summary.toPandas(), summary.columns), key=sort_key) == \
        sorted(rows_of(want.toPandas(), want.columns), key=sort_key)
    from skyledger.sources.store import latest_tables
    current = latest_tables(spark, f"{root}/store")
    got = read_table(spark, current, "payloads").toPandas()
    exp = upserts.upsert_payloads(spark, small_dir).toPandas()
    assert sorted(rows_of(got, list(got.columns)), key=sort_key) == sorted(rows_of(exp, list(exp.columns)), key=sort_key)


def test_records_of_a_committed_batch_are_kept_aside(spark, small_dir, tmp_path):
    landing_dir = str(tmp_path / "landing")
    root = fresh_dir(spark, "test-stream-load")
    for t in FEED_TABLES:
        land(small_dir, landing_dir, t, (1, 2))
    os.rename(f"{landing_dir}/launch_feed.parquet/batch-0001.parquet", tmp_path / "late.parquet")
    for run in range(2):
        streams = {t: stream_table(spark, landing_dir, t) for t in FEED_TABLES}
        jobs.start_load_feeds(spark, streams, small_dir, root).awaitTermination()
        summary = jobs.finish_load(spark, small_dir, root).collect()
        assert [(r.batch, r.launches_fetched > 0) for r in summary] == [(1, False), (2, True)]
        if run == 0:
            os.rename(tmp_path / "late.parquet", f"{landing_dir}/launch_feed.parquet/batch-0001.parquet")
    late = jobs.late_feed_records(spark, root)
    assert late.where("feed = 'launches' AND batch = 1").count() == late.count() == \
        read_table(spark, small_dir, "launch_feed").where("batch = 1").count()


def forget_last_commit(root: str) -> None:
    """Leave a query's state as a crash does that comes after the outputs and before the commit."""
    commits = os.path.join(root, "checkpoint", "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


@pytest.mark.parametrize("tables,start,table", [
    (["payload_feed"], jobs.start_manufacturer_counts, jobs.manufacturer_counts_table),
    (["launch_feed"], jobs.start_latest_launches, jobs.latest_launches_table),
    (["launch_feed", "payload_feed"], jobs.start_daily_fetch_counts, jobs.daily_fetch_counts_table),
], ids=["manufacturers", "latest", "daily"])
def test_a_repeated_micro_batch_changes_nothing(spark, small_dir, tmp_path, tables, start, table):
    root = run_in_two_parts(spark, small_dir, tmp_path, tables, start)
    before = sorted(map(str, table(spark, root).collect()))
    forget_last_commit(root)
    streams = [stream_table(spark, str(tmp_path / "landing"), t, max_files_per_trigger=1) for t in tables]
    start(spark, *streams, root).awaitTermination()
    assert before and sorted(map(str, table(spark, root).collect())) == before


def test_a_repeated_micro_batch_of_the_load_has_no_late_records(spark, small_dir, tmp_path):
    landing_dir, root = str(tmp_path / "landing"), fresh_dir(spark, "test-stream-load")
    for t in FEED_TABLES:
        land(small_dir, landing_dir, t, (1, 2))
    for run in range(2):
        streams = {t: stream_table(spark, landing_dir, t) for t in FEED_TABLES}
        jobs.start_load_feeds(spark, streams, small_dir, root).awaitTermination()
        if run == 0:
            forget_last_commit(root)
    assert [r.batch for r in jobs.finish_load(spark, small_dir, root).collect()] == [1, 2]
    assert jobs.late_feed_records(spark, root).count() == 0


@pytest.mark.parametrize("job,sql", [
    (jobs.stream_latest_launches, jobs.STREAM_LATEST_LAUNCHES_SQL),
    (jobs.stream_failure_rate_by_year, jobs.STREAM_FAILURE_RATE_BY_YEAR_SQL),
    (jobs.stream_manufacturer_counts, jobs.STREAM_MANUFACTURER_COUNTS_SQL),
    (jobs.stream_daily_fetch_counts, jobs.STREAM_DAILY_FETCH_COUNTS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_stream_jobs_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir, sql))
