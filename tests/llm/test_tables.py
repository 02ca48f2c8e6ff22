"""Joins that deal the rows of frequent keys to several tasks."""

from __future__ import annotations

from collections import Counter

from skyledger.llm.tables import join_counted


def test_frequent_and_rare_keys_find_all_their_rows(spark):
    # Made-up keys: one has most rows, others few, one is null and one is in no table of keys.
    keys = [7] * 3000 + [i for i in range(100, 1600) for _ in (0, 1)] + [None, 5]
    rows = spark.createDataFrame(list(enumerate(keys)), "row long, key int") \
        .selectExpr("row", "key", "row AS part")
    counts = rows.where("key IS NOT NULL").groupBy("key").count().where("count > 1").checkpoint()
    found = join_counted(rows, counts, ["key"], "count", ["row"])
    assert found.columns == ["key", "row", "part", "count"]
    assert sorted(r.row for r in found.collect()) == list(range(6000))
    assert Counter(r["count"] for r in found.collect()) == {3000: 3000, 2: 3000}


def test_no_keys(spark):
    rows = spark.createDataFrame([(1, 2)], "row long, key int")
    keys = spark.createDataFrame([], "key int, count long")
    assert join_counted(rows, keys, ["key"], "count", ["row"]).count() == 0
