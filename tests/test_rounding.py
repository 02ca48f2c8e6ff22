"""Exact half-up rounding of ratios against Python's decimal arithmetic, ties included."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

from skyledger.functions.columns import ratio_half_up


def expected(p: int, q: int, scale: int, factor: int) -> float | None:
    """``factor * p / q`` rounded half up to ``scale`` decimals, from exact fractions."""
    if q == 0:
        return None
    scaled = Fraction(factor * p, q) * 10 ** scale
    units = (2 * scaled.numerator + scaled.denominator) // (2 * scaled.denominator)
    return float(Decimal(units).scaleb(-scale))


def test_ratio_half_up_matches_exact_arithmetic(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(0, 10 ** 6), rng.randrange(0, 10 ** 6)) for _ in range(400)]
    # Exact ties at two decimals (x.xx5) and one decimal (x.x5), plus zero denominators.
    pairs += [(1, 8), (3, 8), (5, 8), (1, 16), (1, 200), (3, 400), (0, 5), (7, 0), (0, 0)]
    df = spark.createDataFrame(pairs, "p long, q long")
    got = df.select("p", "q", ratio_half_up("p", "q", 2, factor=100).alias("pct"),
                    ratio_half_up("p", "q", 1).alias("r1")).collect()
    for row in got:
        assert row.pct == expected(row.p, row.q, 2, 100), row
        assert row.r1 == expected(row.p, row.q, 1, 1), row
    by_pair = {(r.p, r.q): r for r in got}
    assert by_pair[(1, 8)].pct == 12.5 and by_pair[(1, 16)].pct == 6.25
    assert by_pair[(1, 200)].r1 == 0.0 and by_pair[(5, 8)].r1 == 0.6
