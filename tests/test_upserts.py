"""The set-based merge against the record-at-a-time model, on the sample and odd tables."""

from __future__ import annotations

import pandas as pd
import pytest

from skyledger.operators import flatten
from skyledger.operators.integrity import bad_batches
from skyledger.plans import upserts
from skyledger.sources import read_table
from tests import sequential_model
from tests.oracle import assert_same_rows, duck, rows_of, sort_key


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def case(request, spark):
    tables = request.getfixturevalue(request.param)
    stored = {t: read_table(spark, tables, t).toPandas()
              for t in ("rockets", "launches", "launch_dates", "launch_cores", "payloads")}
    rf, lf, pf = (read_table(spark, tables, t) for t in ("rocket_feed", "launch_feed", "payload_feed"))
    flat = {
        "rockets": flatten.flatten_rockets(rf, keep=("seq", "batch")).toPandas(),
        "launches": flatten.flatten_launches(lf, keep=("seq", "batch")).toPandas(),
        "dates": flatten.split_launch_dates(lf, keep=("seq", "batch")).toPandas(),
        "cores": flatten.explode_cores(lf, keep=("seq",)).toPandas(),
        "payloads": flatten.flatten_payloads(pf, keep=("seq", "batch")).toPandas(),
        "bad_batches": [r.batch for r in bad_batches(rf, lf).collect()],
    }
    return tables, stored, sequential_model.run(stored, flat)


def _rows(records, columns):
    return sorted(rows_of(pd.DataFrame(records, columns=columns), columns), key=sort_key)


def _spark_rows(df):
    pdf = df.toPandas()
    return sorted(rows_of(pdf, list(pdf.columns)), key=sort_key)


def test_rockets(spark, case):
    tables, _, model = case
    got = upserts.upsert_rockets(spark, tables)
    assert _spark_rows(got) == _rows(model["rockets"], got.columns)


def test_launches(spark, case):
    tables, _, model = case
    got = upserts.upsert_launches(spark, tables)
    assert _spark_rows(got) == _rows(model["launches"], got.columns)


def test_launch_dates(spark, case):
    tables, _, model = case
    got = upserts.upsert_launch_dates(spark, tables)
    assert _spark_rows(got) == _rows(model["launch_dates"], got.columns)


def test_cores(spark, case):
    tables, stored, model = case
    got = upserts.replace_launch_cores(spark, tables).toPandas()
    want = pd.DataFrame(model["launch_cores"])
    want["core_pos"] = want.groupby("launch_id")["id"].rank(method="first").astype(int) - 1
    cols = [c for c in got.columns if c != "id"]
    assert sorted(rows_of(got, cols), key=sort_key) == sorted(rows_of(want, cols), key=sort_key)
    assert got["id"].is_unique
    high = stored["launch_cores"]["id"].max()
    kept = set(stored["launch_cores"]["id"])
    new = got[~got["id"].isin(kept)]
    assert (new["id"] > high).all()


def test_payloads(spark, case):
    tables, _, model = case
    got = upserts.upsert_payloads(spark, tables)
    assert _spark_rows(got) == _rows(model["payloads"], got.columns)


def test_rejects(spark, case):
    tables, _, model = case
    got = upserts.payload_link_rejects(spark, tables)
    assert _spark_rows(got) == sorted(model["rejects"], key=sort_key)


def test_displaced(spark, case):
    tables, _, model = case
    got = upserts.displaced_launches(spark, tables)
    assert _spark_rows(got) == sorted(model["displaced"], key=sort_key)


def test_evictions(spark, case):
    tables, _, model = case
    got = upserts.name_eviction_audit(spark, tables)
    assert _spark_rows(got) == sorted(model["evictions"], key=sort_key)


def test_change_log(spark, case):
    tables, _, model = case
    got = upserts.feed_change_log(spark, tables).select("seq", "launch_id", "column_name")
    assert _spark_rows(got) == sorted(model["changes"], key=sort_key)


def test_unlinked(spark, case):
    tables, _, model = case
    got = upserts.unlinked_payloads(spark, tables)
    assert _spark_rows(got) == sorted(model["unlinked"], key=sort_key)


@pytest.mark.parametrize("job,sql", [
    (upserts.upsert_rockets, upserts.UPSERT_ROCKETS_SQL),
    (upserts.displaced_launches, upserts.DISPLACED_LAUNCHES_SQL),
    (upserts.name_eviction_audit, upserts.NAME_EVICTION_AUDIT_SQL),
    (upserts.launch_date_slips, upserts.LAUNCH_DATE_SLIPS_SQL),
    (upserts.payload_link_rejects, upserts.PAYLOAD_LINK_REJECTS_SQL),
    (upserts.upsert_launches, upserts.UPSERT_LAUNCHES_SQL),
    (upserts.upsert_launch_dates, upserts.UPSERT_LAUNCH_DATES_SQL),
    (upserts.upsert_payloads, upserts.UPSERT_PAYLOADS_SQL),
    (upserts.unlinked_payloads, upserts.UNLINKED_PAYLOADS_SQL),
    (upserts.feed_change_log, upserts.FEED_CHANGE_LOG_SQL),
    (upserts.payload_rejects_by_batch, upserts.PAYLOAD_REJECTS_BY_BATCH_SQL),
])
def test_duckdb_sql(spark, case, job, sql):
    tables = case[0]
    assert_same_rows(job(spark, tables), duck(tables, sql))


def test_two_key_rule_on_a_made_up_case(spark):
    # Made-up rockets: (R1, A), (R2, A), (R2, B) in feed order must leave only (R2, B).
    from skyledger.operators.merge import conflict_history, survivors
    rows = [("R1", "A", 1, 1), ("R2", "A", 1, 2), ("R2", "B", 1, 3), (None, "C", 1, 4), (None, "D", 1, 5)]
    cands = spark.createDataFrame(rows, "id string, name string, _batch long, _seq long")
    left = survivors(conflict_history(cands)).select("id", "name").collect()
    assert sorted((r.id or "", r.name) for r in left) == [("", "C"), ("", "D"), ("R2", "B")]


def test_rejects_by_batch_sum_to_the_rejects(spark, case):
    tables, _, model = case
    got = upserts.payload_rejects_by_batch(spark, tables).toPandas()
    want = pd.DataFrame(model["rejects"], columns=["seq", "batch", "payload_id", "launch_id", "reason"])
    counts = want.groupby(["batch", "reason"]).size()
    assert {(r.batch, r.reason): r.records for r in got.itertuples()} == counts.to_dict()
