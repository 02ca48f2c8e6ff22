"""Launch, core and payload reports against DuckDB statements of the same results; approximate reports
against exact answers computed in DuckDB."""

from __future__ import annotations

import math

import pytest

from skyledger.plans import core_reports, launch_reports, payload_reports
from tests.oracle import assert_same_rows, duck

L, C, P = launch_reports, core_reports, payload_reports
CASES = [
    (L.failure_rate_by_rocket, L.FAILURE_RATE_BY_ROCKET_SQL),
    (L.failure_rate_by_launchpad_year, L.FAILURE_RATE_BY_LAUNCHPAD_YEAR_SQL),
    (L.launches_per_month, L.LAUNCHES_PER_MONTH_SQL),
    (L.fairing_recovery_by_year, L.FAIRING_RECOVERY_BY_YEAR_SQL),
    (L.upcoming_launch_schedule, L.UPCOMING_LAUNCH_SCHEDULE_SQL),
    (L.static_fire_lead_days, L.STATIC_FIRE_LEAD_DAYS_SQL),
    (L.crew_flight_counts, L.CREW_FLIGHT_COUNTS_SQL),
    (L.ship_launch_counts, L.SHIP_LAUNCH_COUNTS_SQL),
    (L.cumulative_launches_by_year, L.CUMULATIVE_LAUNCHES_BY_YEAR_SQL),
    (L.success_streaks_by_rocket, L.SUCCESS_STREAKS_BY_ROCKET_SQL),
    (L.rocket_success_rate_drift, L.ROCKET_SUCCESS_RATE_DRIFT_SQL),
    (L.launch_cadence_per_pad, L.LAUNCH_CADENCE_PER_PAD_SQL),
    (C.core_flight_history, C.CORE_FLIGHT_HISTORY_SQL),
    (C.landing_success_by_type_year, C.LANDING_SUCCESS_BY_TYPE_YEAR_SQL),
    (C.reused_core_landing_rate, C.REUSED_CORE_LANDING_RATE_SQL),
    (C.gap_days_quantiles_by_year, C.GAP_DAYS_QUANTILES_BY_YEAR_SQL),
    (P.nationality_payload_counts, P.NATIONALITY_PAYLOAD_COUNTS_SQL),
    (P.customer_manufacturer_pairs, P.CUSTOMER_MANUFACTURER_PAIRS_SQL),
    (P.payloads_per_launch, P.PAYLOADS_PER_LAUNCH_SQL),
    (P.payload_mass_by_orbit_year, P.PAYLOAD_MASS_BY_ORBIT_YEAR_SQL),
    (P.rocket_cost_per_kg, P.ROCKET_COST_PER_KG_SQL),
    (P.customer_activity_span, P.CUSTOMER_ACTIVITY_SPAN_SQL),
    (P.manufacturer_trend_by_year, P.MANUFACTURER_TREND_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(tables, sql))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_reuse_gaps_per_core_multiset(spark, request, which):
    tables = request.getfixturevalue(which)
    cols = ["core_id", "date_unix", "prev_date_unix", "gap_days"]
    got = C.core_reuse_gaps(spark, tables).select(*cols)
    want = duck(tables, C.CORE_REUSE_GAPS_SQL)[cols]
    assert_same_rows(got, want)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_heaviest_launches_totals(spark, request, which):
    tables = request.getfixturevalue(which)
    got = P.heaviest_launches(spark, tables).toPandas()
    want = duck(tables, P.PAYLOADS_PER_LAUNCH_SQL).dropna(subset=["total_mass_kg"])
    top = sorted(want["total_mass_kg"], reverse=True)[:25]
    assert list(got["rank"]) == list(range(1, len(top) + 1))
    assert [round(x, 6) for x in got["total_mass_kg"]] == [round(x, 6) for x in top]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_reports_within_bounds(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = duck(tables, C.GAP_DAYS_QUANTILES_BY_YEAR_SQL.replace(
        "GROUP BY year", "").replace("SELECT year, any_value(n)", "SELECT any_value(n)")
        .replace("PARTITION BY year ORDER BY gap", "ORDER BY gap").replace("count(*) OVER (PARTITION BY year)", "count(*) OVER ()"))
    got = C.approx_gap_quantiles(spark, tables).toPandas().iloc[0]
    n = int(exact["gaps"][0])
    assert got["gaps"] == n
    gaps = sorted(duck(tables, C.CORE_REUSE_GAPS_SQL).dropna(subset=["gap_days"])["gap_days"])
    for p, col in ((0.5, "p50_days"), (0.9, "p90_days")):
        lo = max(0, math.ceil(p * n) - 1 - math.ceil(0.01 * n))
        hi = min(n - 1, math.ceil(p * n) - 1 + math.ceil(0.01 * n))
        assert gaps[lo] - 1e-9 <= got[col] <= gaps[hi] + 1e-9

    cores = C.approx_distinct_cores_by_year(spark, tables).toPandas()
    want = duck(tables, """SELECT l.year, count(DISTINCT c.core_id) AS d, count(*) AS f
        FROM launch_cores c JOIN launches l ON l.id = c.launch_id WHERE c.core_id IS NOT NULL GROUP BY 1""")
    merged = cores.merge(want, on="year", how="outer")
    assert (abs(merged["distinct_cores"] - merged["d"]) <= 0.05 * merged["d"]).all()
    assert (merged["flights"] == merged["f"]).all()

    top = P.approx_top_manufacturers(spark, tables).toPandas()
    counts = duck(tables, "SELECT * FROM (" + __import__("skyledger.plans.reports", fromlist=["x"])
                  .TOP_MANUFACTURERS_SQL + ")")
    total = counts["payload_count"].sum()
    must = set(counts[counts["payload_count"] * 100 >= total]["manufacturer"])
    never = set(counts[counts["payload_count"] * 200 < total]["manufacturer"])
    assert must <= set(top["manufacturer"]) and not (never & set(top["manufacturer"]))
