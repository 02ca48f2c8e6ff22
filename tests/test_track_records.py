"""Launch track records, and core summaries that answer any span of years."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.operators.timeline import totals_before
from skyledger.plans import core_summaries, track_records
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_track_records(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    assert_same_rows(track_records.launch_track_records(spark, tables),
                     duck(tables, track_records.LAUNCH_TRACK_RECORDS_SQL))


def test_equal_times_do_not_count_for_each_other(spark):
    rows = spark.createDataFrame([("a", 5, 1), ("a", 5, 1), ("a", 9, 1), ("a", 200000, 1), ("b", 7, 1),
                                  (None, 5, 1), ("a", None, 1)], "key string, ts bigint, n bigint")
    got = {(r.key, r.ts): r.n for r in totals_before(rows, "key", "ts", ["n"]).collect()}
    assert got == {("a", 5): 0, ("a", 9): 2, ("a", 200000): 3, ("b", 7): 0}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cores_between_years(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = core_summaries.approx_cores_between_years(spark, tables).toPandas()
    exact = duck(tables, """
        WITH f AS (SELECT c.core_id, l.year FROM launch_cores AS c JOIN launches AS l ON l.id = c.launch_id
                   WHERE c.core_id IS NOT NULL AND l.year IS NOT NULL),
             y AS (SELECT DISTINCT year FROM f)
        SELECT a.year AS from_year, b.year AS to_year, count(*) AS flights, count(DISTINCT core_id) AS cores
        FROM y AS a JOIN y AS b ON a.year <= b.year JOIN f ON f.year BETWEEN a.year AND b.year GROUP BY ALL""")
    both = got.merge(exact, on=["from_year", "to_year"], suffixes=("", "_exact"))
    assert len(both) == len(got) == len(exact)
    assert (both.flights == both.flights_exact).all()
    assert ((both.distinct_cores - both.cores).abs() <= 0.05 * both.cores).all()


def test_sketches_of_many_cores_merge(spark):
    years = (spark.range(60000).select((F.col("id") % 3).cast("int").alias("year"), (F.col("id") % 20000).alias("core"))
             .groupBy("year").agg(F.count(F.lit(1)).alias("flights"),
                                  F.hll_sketch_agg("core", core_summaries.SKETCH_BITS).alias("cores")))
    whole = core_summaries.cores_between_years(years).where("from_year = 0 AND to_year = 2").first()
    assert whole.flights == 60000 and abs(whole.distinct_cores - 20000) <= 1000
