"""Launch documents against the stored rows, and their way back through the flattening."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger.operators import flatten
from skyledger.plans import export
from skyledger.sources import read_table


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_documents_flatten_to_the_stored_rows(spark, request, which):
    tables = request.getfixturevalue(which)
    documents = export.export_launch_documents(spark, tables).persist()
    launches = {r.id: r for r in read_table(spark, tables, "launches").collect()}
    back = flatten.flatten_launches(documents, keep=()).collect()
    assert len(back) == len(launches)
    lists = ("fairings_ships_json", "ships_json", "capsules_json")
    for row in back:
        stored = launches[row.id]
        for column in set(row.asDict()) - {"year", "month", "day", *lists}:
            want = stored[column]
            if want is None and column in ("failures_json", "crew_json"):
                want = "[]"
            assert row[column] == want, column
        for column in lists:
            try:
                value = json.loads(stored[column] or "null")
            except ValueError:
                value = None
            want = [v for v in value if isinstance(v, str)] if isinstance(value, list) else []
            assert json.loads(row[column]) == want
    cores, payloads = defaultdict(list), defaultdict(list)
    for r in read_table(spark, tables, "launch_cores").orderBy("id").collect():
        cores[r.launch_id].append((r.core_id, r.flight, r.landpad, None if r.legs is None else bool(r.legs)))
    for r in read_table(spark, tables, "payloads").where("id IS NOT NULL").collect():
        payloads[r.launch_id].append(r.id)
    for d in documents.collect():
        assert [(c.core, c.flight, c.landpad, c.legs) for c in d.cores] == cores[d.id]
        assert d.payloads == sorted(payloads[d.id])
    assert documents.where(F.col("fairings").isNull()).count() == 0
