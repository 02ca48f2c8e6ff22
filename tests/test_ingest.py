"""Feed flattening, batch checks and stored-table audits against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from skyledger.plans import ingest, quality
from tests.oracle import assert_same_rows, duck

CASES = [
    (ingest.flatten_rocket_feed, ingest.FLATTEN_ROCKET_FEED_SQL),
    (ingest.flatten_launch_feed, ingest.FLATTEN_LAUNCH_FEED_SQL),
    (ingest.split_launch_dates, ingest.SPLIT_LAUNCH_DATES_SQL),
    (ingest.explode_feed_cores, ingest.EXPLODE_FEED_CORES_SQL),
    (ingest.flatten_payload_feed, ingest.FLATTEN_PAYLOAD_FEED_SQL),
    (ingest.check_required_fields, ingest.CHECK_REQUIRED_FIELDS_SQL),
    (ingest.feed_record_counts, ingest.FEED_RECORD_COUNTS_SQL),
    (quality.check_flag_domain, quality.CHECK_FLAG_DOMAIN_SQL),
    (quality.table_null_profile, quality.TABLE_NULL_PROFILE_SQL),
    (quality.dangling_payload_links, quality.DANGLING_PAYLOAD_LINKS_SQL),
    (quality.orphan_launch_rockets, quality.ORPHAN_LAUNCH_ROCKETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(tables, sql))


def test_null_profile_covers_every_column(spark, small_dir):
    got = quality.table_null_profile(spark, small_dir).toPandas()
    assert len(got) == 25 + 6 + 11 + 15 + 19
    launches = got[got.table_name == "launches"].set_index("column_name")
    assert (launches.loc["id", "nulls"], launches.loc["id", "rows"]) == (0, 260)
    assert launches.loc["id", "distinct_values"] == 260
    assert launches.loc["year", "blanks"] == 0
