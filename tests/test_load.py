"""The batch-at-a-time versioned load against the one-shot merge, including a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.plans import load, upserts
from skyledger.schemas import FEED_TABLES, struct_type
from skyledger.session import fresh_dir
from skyledger.sources import read_table
from skyledger.sources.store import (StoreFiles, StoreWriter, Version, WriterReplaced,
                                     committed_versions, latest_tables)
from tests.oracle import rows_of, sort_key


def _rows(df, drop=()):
    pdf = df.toPandas()
    cols = [c for c in pdf.columns if c not in drop]
    return sorted(rows_of(pdf, cols), key=sort_key)


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    root = fresh_dir(spark, "test-store")
    versions = load.run_load(spark, small_dir, small_dir, root)
    return root, versions


def test_each_batch_is_committed_once(spark, small_dir, loaded):
    root, versions = loaded
    batches = sorted(r.batch for r in read_table(spark, small_dir, "launch_feed").select("batch").distinct().collect())
    assert [v.batch for v in versions] == batches
    assert any(v.status == "rejected" for v in versions)
    again = load.run_load(spark, small_dir, small_dir, root)
    assert [v.batch for v in again] == batches


@pytest.mark.parametrize("table,job", [
    ("rockets", upserts.upsert_rockets), ("launches", upserts.upsert_launches),
    ("launch_dates", upserts.upsert_launch_dates), ("payloads", upserts.upsert_payloads),
])
def test_final_tables_equal_the_one_shot_merge(spark, small_dir, loaded, table, job):
    current = latest_tables(spark, loaded[0])
    assert _rows(read_table(spark, current, table)) == _rows(job(spark, small_dir))


def test_tables_are_stored_densely(spark, loaded):
    current = latest_tables(spark, loaded[0])
    assert all(f.endswith(".zstd.parquet") for t in load.TABLES for f in read_table(spark, current, t).inputFiles())


def test_cores_equal_up_to_new_ids(spark, small_dir, loaded):
    current = latest_tables(spark, loaded[0])
    got = read_table(spark, current, "launch_cores")
    want = upserts.replace_launch_cores(spark, small_dir)
    assert _rows(got, drop=("id", "core_pos")) == _rows(want, drop=("id", "core_pos"))
    ids = [r.id for r in got.select("id").collect()]
    assert len(ids) == len(set(ids))


def test_summary(spark, small_dir, loaded):
    summary = load.batch_summary(spark, loaded[1]).toPandas()
    rejects = upserts.payload_link_rejects(spark, small_dir).groupBy("batch").count().toPandas()
    fetched = read_table(spark, small_dir, "payload_feed").groupBy("batch").count().toPandas()
    for row in summary.itertuples():
        assert row.payloads_fetched == int(fetched[fetched.batch == row.batch]["count"].sum())
        if row.status == "applied":
            rej = int(rejects[rejects.batch == row.batch]["count"].sum())
            assert (row.payloads_rejected, row.payloads_accepted) == (rej, row.payloads_fetched - rej)
        else:
            assert row.payloads_accepted is None or row.payloads_accepted != row.payloads_accepted


def test_restart_resumes_after_last_committed_batch(spark, small_dir, tmp_path):
    # Land only the first two batches of each feed, load them, then load the full feeds.
    partial = str(tmp_path / "partial")
    for t in ("rocket_feed", "launch_feed", "payload_feed"):
        read_table(spark, small_dir, t).where(F.col("batch") <= 2).write.parquet(f"{partial}/{t}.parquet")
    root = fresh_dir(spark, "test-store")
    first = load.run_load(spark, partial, small_dir, root)
    assert [v.batch for v in first] == [1, 2]
    full = load.run_load(spark, small_dir, small_dir, root)
    assert [v.batch for v in full][:2] == [1, 2] and len(full) > 2
    current = latest_tables(spark, root)
    assert _rows(read_table(spark, current, "launches")) == _rows(upserts.upsert_launches(spark, small_dir))
    assert _rows(read_table(spark, current, "payloads")) == _rows(upserts.upsert_payloads(spark, small_dir))


def test_one_writer_at_a_time(spark, tmp_path):
    # A writer that was taken for dead must not commit over the one that replaced it.
    files = StoreFiles(spark, str(tmp_path / "store"))
    slow, successor = StoreWriter(files), StoreWriter(files)
    with pytest.raises(WriterReplaced):
        slow.commit(Version(1, "applied", "slow", 0))
    successor.commit(Version(1, "applied", "successor", 0))
    assert [v.tables_dir for v in committed_versions(files)] == ["successor"]


@pytest.mark.parametrize("stop_at", ["merge_pending", "in_parallel", "commit"])
def test_load_goes_on_after_a_crash(spark, small_dir, monkeypatch, stop_at):
    root = fresh_dir(spark, "test-store")
    owner = StoreWriter if stop_at == "commit" else load
    original, calls = getattr(owner, stop_at), []

    def crash(*args, **kwargs):
        calls.append(1)
        if len(calls) == 4 or stop_at == "merge_pending":
            raise KeyboardInterrupt
        return original(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(owner, stop_at, crash)
        with pytest.raises(KeyboardInterrupt):
            load.run_load(spark, small_dir, small_dir, root)
    done = [v.batch for v in committed_versions(StoreFiles(spark, root)) if v.batch is not None]
    assert len(done) == (2 if stop_at == "commit" else 0)
    versions = load.run_load(spark, small_dir, small_dir, root)
    assert len({v.batch for v in versions}) == len(versions) > 2
    current = latest_tables(spark, root)
    assert _rows(read_table(spark, current, "payloads")) == _rows(upserts.upsert_payloads(spark, small_dir))


def test_half_written_entries_are_not_read(spark, tmp_path):
    files = StoreFiles(spark, str(tmp_path / "store"))
    StoreWriter(files).commit(Version(1, "applied", "tables", 0))
    (tmp_path / "store" / "_log" / ".000000000002.json.draft").write_text('{"kind": "ver')
    assert [v.batch for v in committed_versions(files)] == [1]


def test_load_into_an_empty_store(spark, small_dir, tmp_path):
    root = fresh_dir(spark, "test-store")
    empty = str(tmp_path / "empty")
    for t in load.TABLES:
        spark.createDataFrame([], struct_type(t)).write.parquet(f"{empty}/{t}.parquet")
    for t in FEED_TABLES:
        read_table(spark, small_dir, t).write.parquet(f"{empty}/{t}.parquet")
    load.run_load(spark, small_dir, None, root)
    current = latest_tables(spark, root)
    assert read_table(spark, current, "launches").count() > 0
    for table, job in (("rockets", upserts.upsert_rockets), ("launches", upserts.upsert_launches),
                       ("payloads", upserts.upsert_payloads)):
        assert _rows(read_table(spark, current, table)) == _rows(job(spark, empty)), table


def test_late_records_are_kept_aside(spark, small_dir, tmp_path):
    # One launch record of batch 1 lands only after batch 2 was committed.
    early = str(tmp_path / "early")
    launches = read_table(spark, small_dir, "launch_feed")
    late = launches.where(F.col("batch") == 1).agg(F.min("seq")).first()[0]
    for t in FEED_TABLES:
        rows = read_table(spark, small_dir, t).where(F.col("batch") <= 2)
        rows = rows.where(F.col("seq") != late) if t == "launch_feed" else rows
        rows.write.parquet(f"{early}/{t}.parquet")
    root = fresh_dir(spark, "test-store")
    first = load.run_load(spark, early, small_dir, root)
    for _ in range(2):
        versions = load.run_load(spark, small_dir, small_dir, root)
        got = load.late_records(spark, root).collect()
        assert [(r.feed, r.batch, r.seq) for r in got] == [("launches", 1, late)]
    assert versions[0].fetched == first[0].fetched
    assert versions[0].fetched["launches"] == launches.where(F.col("batch") == 1).count() - 1


def test_store_versions(spark, small_dir):
    root = fresh_dir(spark, "test-store")
    rows = load.store_versions(spark, small_dir, root).orderBy("version").collect()
    versions = committed_versions(StoreFiles(spark, root))
    assert [r.version for r in rows] == list(range(len(versions)))
    assert (rows[0].batch, rows[0].status) == (None, "initial")
    for row, before, version in zip(rows[1:], rows, versions[1:]):
        assert row.payload_rows == read_table(spark, version.tables_dir, "payloads").count()
        assert row.core_rows == read_table(spark, version.tables_dir, "launch_cores").count()
        assert row.core_id_high_water >= before.core_id_high_water
        if row.status == "rejected":
            assert row[3:] == before[3:]
    assert load.store_versions(spark, small_dir, root).orderBy("version").collect() == rows


def test_every_version_equals_the_merge_of_its_batches(spark, small_dir, loaded):
    from pyspark.sql import functions as F
    from skyledger.operators import merge
    from skyledger.operators.merge import Feeds
    store = upserts.read_store(spark, small_dir)
    feeds = upserts.read_feeds(spark, small_dir)
    for v in loaded[1]:
        if v.status != "applied":
            continue
        upto = Feeds(*[f.where(F.col("batch") <= v.batch)
                       for f in (feeds.rocket_feed, feeds.launch_feed, feeds.payload_feed)]).loadable()
        history = merge.launch_history(store, upto)
        classified = merge.classify_payload_records(history, upto)
        want = {
            "launches": merge.merged_launches(history),
            "rockets": merge.merged_rockets(store, upto),
            "launch_dates": merge.merged_launch_dates(store, upto),
            "payloads": merge.merged_payloads(store, history, classified),
        }
        for table, df in want.items():
            assert _rows(read_table(spark, v.tables_dir, table)) == _rows(df), (v.batch, table)
        got_cores = read_table(spark, v.tables_dir, "launch_cores")
        assert _rows(got_cores, drop=("id", "core_pos")) == \
            _rows(merge.merged_cores(history, store), drop=("id", "core_pos"))


def test_load_on_odd_tables_equals_the_one_shot_merge(spark, odd_dir):
    root = fresh_dir(spark, "test-store")
    versions = load.run_load(spark, odd_dir, odd_dir, root)
    current = latest_tables(spark, root)
    for table, job in (("rockets", upserts.upsert_rockets), ("launches", upserts.upsert_launches),
                       ("launch_dates", upserts.upsert_launch_dates), ("payloads", upserts.upsert_payloads)):
        assert _rows(read_table(spark, current, table)) == _rows(job(spark, odd_dir)), table
    got = read_table(spark, current, "launch_cores")
    want = upserts.replace_launch_cores(spark, odd_dir)
    assert _rows(got, drop=("id", "core_pos")) == _rows(want, drop=("id", "core_pos"))
    assert [v.batch for v in versions] == sorted({v.batch for v in versions})
