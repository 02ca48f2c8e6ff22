"""Corrections of a loaded store against the record-at-a-time model of the same records."""

from __future__ import annotations

from dataclasses import replace

import pandas as pd
import pytest

from skyledger.operators import flatten
from skyledger.plans import corrections, load
from skyledger.plans.corrections import Corrections, LoadedStore
from skyledger.session import fresh_dir
from skyledger.sources import read_table
from skyledger.sources.store import committed_versions
from tests import sequential_model
from tests.oracle import rows_of, sort_key


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def case(request, spark):
    tables = request.getfixturevalue(request.param)
    root = fresh_dir(spark, "test-store")
    load.run_load(spark, tables, tables, root)
    stored = {t: read_table(spark, tables, t).toPandas() for t in load.TABLES}
    rf, lf, pf = (read_table(spark, tables, t) for t in ("rocket_feed", "launch_feed", "payload_feed"))
    flat = {
        "rockets": flatten.flatten_rockets(rf, keep=("seq", "batch")).toPandas(),
        "launches": flatten.flatten_launches(lf, keep=("seq", "batch")).toPandas(),
        "dates": flatten.split_launch_dates(lf, keep=("seq", "batch")).toPandas(),
        "cores": flatten.explode_cores(lf, keep=("seq",)).toPandas(),
        "payloads": flatten.flatten_payloads(pf, keep=("seq", "batch")).toPandas(),
    }
    return tables, root, stored, flat


def model(case, rejected, without=()):
    """The model's tables from sound records only, apart from those of some batches."""
    _, _, stored, flat = case
    required = {"rockets": ["name"], "launches": ["id", "name", "flight_number", "upcoming"]}
    sound = {name: rows.dropna(subset=required.get(name, [])) for name, rows in flat.items()}
    kept = sound["launches"].seq
    sound["dates"] = sound["dates"][sound["dates"].seq.isin(kept)]
    for name in ("rockets", "launches", "dates", "payloads"):
        sound[name] = sound[name][~sound[name].batch.isin(without)]
    return sequential_model.run(stored, {**sound, "bad_batches": list(rejected)})


def rows(records, columns):
    return sorted(rows_of(pd.DataFrame(records, columns=columns), columns), key=sort_key)


def table(spark, version, name, drop=()):
    df = read_table(spark, version.tables_dir, name).drop(*drop)
    return df.columns, rows(df.toPandas(), df.columns)


def assert_tables(spark, version, want, names=load.TABLES):
    for name in names:
        columns, got = table(spark, version, name, ("id",) if name == "launch_cores" else ())
        assert got == rows(want[name], columns), name


def test_backfill(spark, case):
    tables, root = case[:2]
    store = LoadedStore(spark, tables, root)
    assert store.rejected
    version = store.correct(Corrections(backfilled=tuple(sorted(store.rejected))))
    want = model(case, ())
    assert_tables(spark, version, want)
    got = corrections.backfill_rejected_batches(spark, tables, root)
    assert got.columns == ["id", "name", "seq", "backfilled", "cores", "payloads"]
    found = got.collect()
    assert sorted((r.id, r.name, r.seq) for r in found) == sorted(want["sources"])
    assert any(r.backfilled for r in found) and sum(r.cores for r in found) == len(want["launch_cores"])
    bad = spark.read.parquet(f"{version.tables_dir}/quarantine.parquet").collect()
    assert bad and all(r.batch in store.rejected and r.missing for r in bad)
    again = LoadedStore(spark, tables, root)
    assert again.current.tables_dir == version.tables_dir == corrections.backfill(again).tables_dir


def test_withdrawal(spark, case):
    tables, root, _, flat = case
    store = LoadedStore(spark, tables, root)
    plain = store.correct(Corrections())
    assert corrections.withdraw(store, 99) == corrections.withdraw(store, max(store.rejected)) == plain
    before, after = model(case, store.rejected), model(case, store.rejected, [2])
    got = corrections.withdraw_batch(spark, tables, 2, root)
    assert_tables(spark, LoadedStore(spark, tables, root).current, after)
    old, new = ({i: seq for i, _, seq in m["sources"]} for m in (before, after))
    want = {(i, "removed" if i not in new else "restored" if i not in old else "reverted", new.get(i))
            for i in old.keys() | new.keys() if i not in old or i not in new or old[i] != new[i]}
    assert {(r.launch_id, r.change, r.seq) for r in got.collect()} == want
    assert want or all(v.status == "rejected" for v in load.batch_versions(store.files))
    assert load.run_load(spark, tables, tables, root)[-1].batch == flat["payloads"].batch.max()
    assert corrections.withdraw_batch(spark, tables, 2, root).count() == 0


def test_links_and_late_launches(spark, case):
    tables, root = case[:2]
    store = LoadedStore(spark, tables, root)
    store.correct(Corrections())
    want = model(case, store.rejected)
    lost = corrections.restore_payload_links(spark, tables, root)
    columns = ["payload_id", "lost_launch_id", "launch_id"]
    assert lost.columns == columns
    assert want["lost"] or all(v.status == "rejected" for v in load.batch_versions(store.files))
    assert rows(lost.toPandas(), columns) == rows(want["lost"], columns)
    back = {(i, launch) for i, launch, now in want["lost"] if now}
    linked = {(p["id"], p["launch_id"]) for p in want["payloads"] if p["launch_id"]} | back
    got = read_table(spark, LoadedStore(spark, tables, root).current.tables_dir, "payloads").collect()
    assert {(r.id, r.launch_id) for r in got if r.launch_id} == linked and len(got) == len(want["payloads"])

    present = {i for i, _, _ in want["sources"]}
    skipped = [r for r in want["rejects"] if r[4] == "missing launch"]
    taken = {r[0] for r in want["rejects"]}
    flat = case[3]["payloads"]
    rivals = [(r.seq, r.id) for r in flat[~flat.batch.isin(store.rejected)].itertuples() if r.seq not in taken]
    rivals += [(r[0], r[2]) for r in skipped if r[3] in present]
    latest = {}
    for seq, i in rivals:
        latest[i] = max(seq, latest.get(i, 0))
    outcomes = sorted((seq, "missing" if launch not in present
                       else "superseded" if i is not None and latest[i] > seq else "loaded")
                      for seq, _, i, launch, _ in skipped)
    got = corrections.retry_skipped_payloads(spark, tables, root).collect()
    assert sorted((r.seq, r.outcome) for r in got) == outcomes
    after = read_table(spark, LoadedStore(spark, tables, root).current.tables_dir, "payloads")
    loaded = {(r.payload_id, r.launch_id) for r in got if r.outcome == "loaded"}
    assert loaded <= {(r.id, r.launch_id) for r in after.collect()}
    count = len(committed_versions(store.files))
    assert corrections.retry_skipped_payloads(spark, tables, root).count() == len(outcomes)
    assert len(committed_versions(LoadedStore(spark, tables, root).files)) == count


def test_corrected_payloads_leave_the_other_tables_alone(spark, case):
    """Core ids included, which a new merge of all records would give out again."""
    tables, root = case[:2]
    store = LoadedStore(spark, tables, root)
    before = store.current
    fixes = corrections.corrections_of(before)
    after = store.correct(replace(fixes, retried=not fixes.retried))
    assert after.tables_dir != before.tables_dir
    for name in corrections.OTHER_TABLES:
        assert table(spark, after, name) == table(spark, before, name), name
    assert after.high_water == before.high_water
