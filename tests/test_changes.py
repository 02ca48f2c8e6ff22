"""Published changes of the stored tables, and the reports kept current from them."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.operators.changes import row_changes
from skyledger.plans import changes, load, reports
from skyledger.session import fresh_dir
from skyledger.sources import read_table
from skyledger.sources.store import StoreFiles, committed_versions
from tests.oracle import rows_of


def test_rows_are_compared_by_value_and_number(spark):
    schema = "id string, list_json string"
    before = spark.createDataFrame([("a", "[1, 2]"), ("b", None), ("b", None), ("c", "[1"), ("d", "1,2")], schema)
    after = spark.createDataFrame([("a", "[1,2]"), ("b", None), (None, "[]"), (None, "[]"), ("c", "[1"), ("d", "1")],
                                  schema)
    got = {(r.id, r.list_json): r.copies for r in row_changes(before, after, ["id", "list_json"]).collect()}
    assert got == {("b", None): -1, (None, "[]"): 2, ("d", "1,2"): -1, ("d", "1"): 1}


def test_json_text_of_unchanged_rows_is_not_parsed(spark, capsys):
    rows = spark.createDataFrame([("a", "[1, 2]")], "id string, list_json string")
    row_changes(rows, rows, ["id", "list_json"]).explain()
    plan = capsys.readouterr().out
    parsed, compared = plan.lower().find("json("), plan.find("Union")
    assert 0 < parsed < compared and "json(" not in plan[compared:].lower()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def published(spark, data_dir, request):
    tables, root = f"{data_dir}/{request.param}", fresh_dir(spark, "test-store")
    changes_dir, reports_dir = fresh_dir(spark, "test-changes"), fresh_dir(spark, "test-reports")
    load.run_load(spark, tables, tables, root)
    counts = changes.write_changes(spark, root, changes_dir).collect()
    headlines = changes.write_reports(spark, root, changes_dir, reports_dir).orderBy("version").collect()
    return committed_versions(StoreFiles(spark, root)), counts, changes_dir, headlines, reports_dir


def _values(df, columns) -> Counter:
    return Counter(rows_of(df.toPandas(), columns))


def test_only_rows_that_a_batch_touched_are_compared(spark, published):
    for version in published[0]:
        if version.status == "applied":
            before, after = load.touched_rows(spark, version, "launches")
            assert after.count() <= version.fetched["launches"]
            assert after.count() - before.count() == version.rows["launches"] - max(
                (v for v in published[0] if v.batch is None or v.batch < version.batch),
                key=lambda v: v.batch or 0).rows["launches"]


def test_changes_turn_one_version_into_the_next(spark, published):
    versions, counts, changes_dir, _, _ = published
    assert len(counts) == (len(versions) - 1) * len(load.TABLES)
    for row in counts:
        before, after = versions[row.version - 1], versions[row.version]
        assert row.batch == after.batch
        assert row.rows_added - row.rows_removed == after.rows[row.table_name] - before.rows[row.table_name]
        if after.status == "rejected":
            assert (row.rows_added, row.rows_removed) == (0, 0)
            continue
        # JSON columns are left to the comparison by value above.
        cols = [c for c in changes._compared(row.table_name) if not c.endswith("_json")]
        state = _values(read_table(spark, before.tables_dir, row.table_name), cols)
        written = spark.read.parquet(f"{changes_dir}/{row.table_name}/version={row.version}")
        assert written.agg(F.sum(F.abs("copies"))).first()[0] in (row.rows_added + row.rows_removed, None)
        pdf = written.toPandas()
        for value, n in zip(rows_of(pdf, cols), pdf["copies"]):
            state[value] += int(n)
        assert +state == _values(read_table(spark, after.tables_dir, row.table_name), cols)
        assert min(state.values(), default=0) >= 0


def test_reports_equal_a_full_run_of_every_version(spark, published):
    versions, _, _, headlines, reports_dir = published
    assert [h.version for h in headlines] == list(range(len(versions)))
    for h, v in zip(headlines, versions):
        overall = reports.overall_failure_rate(spark, v.tables_dir).first()
        assert (h.batch, h.failures, h.total, h.failure_rate_pct) == (
            v.batch, overall.failures, overall.total, overall.failure_rate_pct)
        days = reports.avg_days_between_core_reuses(spark, v.tables_dir).first()[0]
        assert h.average_days_between_flights == days
        for name in ("failure_rate_by_year", "top_manufacturers", "top_customers"):
            want = getattr(reports, name)(spark, v.tables_dir)
            got = spark.read.parquet(f"{reports_dir}/{name}/version={h.version}")
            assert _values(got, want.columns) == _values(want, want.columns)
        entries = [reports.top_manufacturers(spark, v.tables_dir), reports.top_customers(spark, v.tables_dir)]
        assert [h.manufacturer_entries, h.customer_entries] == [
            df.agg(F.coalesce(F.sum("payload_count"), F.lit(0))).first()[0] for df in entries]
