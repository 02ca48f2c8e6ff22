"""Property: the set-based two-key rule equals applying records one at a time."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.operators.merge import conflict_history, survivors

IDS = st.sampled_from(["R1", "R2", "R3", None])
NAMES = st.sampled_from(["A", "B", "C"])


def sequential(rows):
    """Insert in order; each record evicts every present row sharing its non-null id or its name."""
    present = []
    for seq, (rid, name) in enumerate(rows):
        present = [r for r in present
                   if not ((rid is not None and r[1] == rid) or r[2] == name)]
        present.append((seq, rid, name))
    return sorted(seq for seq, _, _ in present)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(IDS, NAMES), min_size=1, max_size=8))
def test_two_key_rule_equals_sequential_inserts(spark, rows):
    data = [(rid, name, 1, seq) for seq, (rid, name) in enumerate(rows)]
    cands = spark.createDataFrame(data, "id string, name string, _batch long, _seq long")
    got = sorted(r._seq for r in survivors(conflict_history(cands)).select("_seq").collect())
    assert got == sequential(rows)
