"""Text counts as JSON only if it is exactly one value. The texts are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.functions.json_values import json_tokens
from skyledger.sources.landed import classify_lines, typed_records


@pytest.mark.parametrize("text, tokens", [
    ('["Boeing", "SSL"]', ["boeing", "ssl"]), ('"Boeing"', ["boeing"]), ('{"a": "x"}', ["x"]),
    ('"Boeing", "SSL"', None), ('["a"]]', None), ('["a"]] x', None), ('"a"} x', None),
    ('1, "x": 2', None), ("", None), ("[null]", []), (None, None)])
def test_only_one_whole_value_counts(spark, text, tokens):
    row = spark.createDataFrame([(text,)], "t string").select(json_tokens(F.col("t")).alias("x"))
    assert (row.first().x or []) == (tokens or [])


def test_landed_launches(spark):
    body = '{"id": "a", "name": "n", "flight_number": %s, "upcoming": false%s}'
    bodies = [body % (5, ""), body % (5, ', "auto_update": null'), body % (5, ', "auto_update": false'),
              body % ("5.0", ""), body % ("12345678901234567890", ""), body % (5, "") + "] x",
              body % (5, "") + ", {}"]
    lines = spark.createDataFrame(
        [(i, "launches", 1, "f", None, b) for i, b in enumerate(bodies)],
        "line_id long, feed string, batch long, file string, fetched_at timestamp_ntz, body string")
    found = classify_lines(lines)
    assert [r.status for r in found.orderBy("line_id").collect()] == \
        ["ok"] * 3 + ["bad_type"] * 2 + ["bad_json"] * 2
    records = typed_records(found, "launches").orderBy("seq").collect()
    assert [r.auto_update for r in records] == [True, None, False]
