"""Collocations against a plain count over the same texts, which are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from skyledger.llm import collocations as co

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least, listed):
    """By the definitions, one phrase at a time."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in found.items():
            if len(p) == 2 and any(p in (q[:2], q[1:]) and 100 * b >= 50 * a
                                   for q, b in found.items() if len(q) == 3):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                 for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:listed], 1)]
    return sorted(out)


def sample():
    pick = random.Random(3)
    common = ["the", "of", "New", "york", "city", "Übung", "übung", "a b", "日本", "x"]
    ends = [" ", "  ", "\t", " ", " ", ", ", ".", "\n", " \x0b", "! "]
    rows = [(pick.choice(["en", "de", None, "und", ""]),
             "".join(pick.choice(common) + pick.choice(ends) for _ in range(pick.randrange(60)))) for _ in range(600)]
    return [*rows, rows[0], ("en", None), ("en", ""), (None, " .\n"), ("fr", "New York City"),
            ("en", "the new york " * 20000)]


@pytest.mark.parametrize("bits", [co.MOST_BITS, co.PIECE_BITS])
def test_equals_plain_counts(spark, monkeypatch, bits):
    monkeypatch.setattr(co, "MOST_BITS", bits)
    rows = sample()
    docs = spark.createDataFrame(rows, "lang string, text string")
    want = expected(rows, 10, 40)
    assert len(want) > 100
    assert sorted(map(tuple, co.collocations(docs, listed=40).collect())) == want


def test_counts_part_runs_with_one_fingerprint(spark, monkeypatch):
    monkeypatch.setattr(co.wd, "span_hash", lambda sums, start, end: (end - start).astype(np.uint64) % np.uint64(3))
    texts = spark.createDataFrame([("en", "ab cd ab cd ef")] * 2, "lang string, text string")
    plain = Counter(" ".join(w) for s in (1, 2, 3) for w in zip(*["ab cd ab cd ef".split()[i:] for i in range(s)]))
    bitmap = type("Value", (), {"value": np.full(co.PIECE_BITS // 8, 255, np.uint8)})
    counts = Counter()
    for batch in co._phrases(_batches(texts), 3, bitmap):
        for row in batch.to_pylist():
            counts[row["phrase"]] += row["n"]
    assert counts.pop("") == 10
    assert counts == Counter({p: 2 * n for p, n in plain.items()})


def _batches(df):
    return iter(df.toArrow().to_batches())


def test_products_beyond_64_bits(spark, monkeypatch):
    n = 987_654_321_012
    counts = spark.createDataFrame(
        [("en", 0, "", 5 * n), ("en", 1, "a", 2 * n), ("en", 1, "b", n + 5), ("en", 2, "a b", n)],
        "lang string, size int, phrase string, n long")
    monkeypatch.setattr(co, "phrase_counts", lambda *_: counts)
    row = co.collocations(spark.createDataFrame([], "lang string, text string")).first()
    assert row.score == 10**6 * n * n // (2 * n * (n + 5))


def test_empty_table_and_clashing_columns(spark):
    assert co.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    docs = spark.createDataFrame([("x y",) * 5] * 10, "text string, lang string, n string, size string, phrase string")
    assert [(r.lang, r.phrase, r.a, r.n) for r in co.collocations(docs).collect()] == [("x y", "x y", 10, 20)]
