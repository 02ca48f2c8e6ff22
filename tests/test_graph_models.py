"""Core clusters against a union-find; the learned models against their quality bar."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from skyledger.plans import core_reports, models


def union_find_components(pairs: pd.DataFrame) -> dict[str, str]:
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, group in pairs.dropna().groupby("launch_id"):
        items = list(group["core_id"])
        for it in items:
            find(it)
        for a, b in zip(items, items[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members: dict[str, list[str]] = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    return {x: min(m) for m in members.values() for x in m}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_core_clusters_match_union_find(spark, request, which):
    tables = request.getfixturevalue(which)
    pairs = pd.read_parquet(os.path.join(tables, "launch_cores.parquet"), columns=["launch_id", "core_id"])
    want = union_find_components(pairs)
    got = core_reports.core_cluster_components(spark, tables).toPandas()
    assert dict(zip(got.core_id, got.component)) == want
    sizes = pd.Series(list(want.values())).value_counts()
    assert all(sizes[c] == s for c, s in zip(got.component, got.component_size))


def test_made_up_long_chain(spark):
    # Made-up memberships forming one chain c00-c01-...-c29 through shared groups, plus a loner.
    rows = [(f"g{i}", f"c{i:02d}") for i in range(30)] + [(f"g{i + 1}", f"c{i:02d}") for i in range(29)]
    rows.append(("solo", "z"))
    df = spark.createDataFrame(rows, "launch_id string, core_id string")
    from skyledger.operators.graph import connected_components
    got = {r.core_id: r.component for r in connected_components(df, "launch_id", "core_id").collect()}
    assert got["z"] == "z" and {v for k, v in got.items() if k != "z"} == {"c00"}


def test_rounds_carry_numbers_instead_of_text(spark, monkeypatch):
    from skyledger.operators import graph
    kept, checkpointed = [], graph.checkpointed
    monkeypatch.setattr(graph, "checkpointed", lambda df: kept.append(df.dtypes) or checkpointed(df))
    rows = [("g1", "b"), ("g1", "c"), ("g2", "c"), ("g2", "a"), ("g2", "a"), ("g3", "z"), (None, "b"), ("g3", None)]
    df = spark.createDataFrame(rows, "launch_id string, core_id string")
    got = graph.connected_components(df, "launch_id", "core_id").collect()
    assert sorted((r.core_id, r.component) for r in got) == [("a", "a"), ("b", "a"), ("c", "a"), ("z", "z")]
    # The names are read before the first round and given back after the last.
    assert all(kind == "bigint" for columns in kept[1:-1] for _, kind in columns)


def test_landing_model_quality(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    quality = models.landing_model_holdout_auc(spark, tables).first()
    assert quality.test_rows > 0 and quality.auc >= 0.75
    scored = models.landing_success_model(spark, tables).toPandas()
    unknown = pd.read_parquet(os.path.join(tables, "launch_cores.parquet"))
    unknown = unknown[(unknown.landing_attempt == 1) & unknown.landing_success.isna()]
    assert sorted(scored["id"]) == sorted(unknown["id"])
    assert scored["p_landing"].between(0, 1).all()


def test_launch_outcome_model_scores_every_upcoming_launch(spark, small_dir):
    scored = models.launch_outcome_model(spark, small_dir).toPandas()
    launches = pd.read_parquet(os.path.join(small_dir, "launches.parquet"))
    assert sorted(scored["launch_id"]) == sorted(launches[launches.upcoming == 1]["id"])
    assert scored["p_success"].between(0, 1).all()


def test_models_score_in_a_session_that_has_observed_a_table(spark, small_dir):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get["rows"] == 3
    assert models.launch_outcome_quality(spark, small_dir).first().training_rows > 0
    assert models.landing_success_model(spark, small_dir).count() == models.landing_attempts(
        spark, small_dir).where("label IS NULL").count()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_core_clusters_match_duckdb_sql(spark, request, which):
    from tests.oracle import assert_same_rows, duck
    tables = request.getfixturevalue(which)
    assert_same_rows(core_reports.core_cluster_components(spark, tables),
                     duck(tables, core_reports.CORE_CLUSTER_COMPONENTS_SQL))
