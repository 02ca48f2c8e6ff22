"""The language model against plain counts, on its normalisation, and on texts it has not seen."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import language_model as lm

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) + [lm.END]


def made_up_texts():
    """Texts of two invented languages, in which words follow one another in pairs; odd ones too."""
    pick = random.Random(11)
    words = [[f"{a}{b}{end}" for a in "bdfgkl" for b in "aeiou"] for end in ("ung", "tion")]
    texts = []
    for k in range(300):
        own, text = words[k % 2], []
        for _ in range(40):
            i = pick.randrange(len(own))
            text += [own[i], own[(i + 1) % len(own)]]
        texts.append(" ".join(text))
    return texts + [None, "", " \t\n", "Never SEEN é", "a  b\x0bc\xa0d", texts[0], "the the " * 3000]


@pytest.fixture
def docs(spark, tmp_path):
    path = str(tmp_path / "docs.parquet")
    spark.createDataFrame([(i, t, i % 10 != 0, "x") for i, t in enumerate(made_up_texts())],
                          "doc_id long, text string, learn boolean, row string").coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("head, slice_bytes", [(lm.HEAD, lm.SLICE_BYTES), (20, 3000)])
def test_counts_and_held_out_texts(docs, monkeypatch, head, slice_bytes):
    monkeypatch.setattr(lm, "HEAD", head)
    monkeypatch.setattr(lm, "SLICE_BYTES", slice_bytes)
    rows = lm.score_texts(docs, F.col("learn")).collect()
    assert len(rows) == docs.count() and {r.row for r in rows} == {"x"}
    seen = Counter(w for r in rows if r.learn for w in tokens(r.text))
    n, v = seen.total(), len(seen)
    for r in rows:
        words = tokens(r.text)
        assert (r.likelihood.n_tokens, r.likelihood.n_known, r.likelihood.train_tokens) == \
            (len(words), sum(w in seen for w in words), n)
        base = sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words)
        assert r.likelihood.base_score == pytest.approx(base, rel=1e-9)
    if head == lm.HEAD:
        new = [r.likelihood for r in rows if not r.learn and r.doc_id < 300]
        assert sum(r.score for r in new) > 0.8 * sum(r.base_score for r in new)


def test_probabilities_of_all_words_add_up(monkeypatch):
    pick = np.random.default_rng(2)
    names = [lm.END] + [f"w{k}" for k in range(900)]
    n = np.sort(pick.integers(1, 1000, len(names)))[::-1]
    words = pa.array(names)
    ending = lm._endings(words) % lm.ENDINGS
    slots = lm.CLASSES * lm.MEMBERS
    single = n[:slots].reshape(lm.CLASSES, lm.MEMBERS)
    rest = np.bincount(ending[slots:], n[slots:], lm.ENDINGS) + 0.1 * (np.bincount(ending[slots:], minlength=lm.ENDINGS) + 1)
    classes = np.append(single.sum(1), rest)
    vocabulary = lm.Vocabulary(words, n, np.log(classes / classes.sum()).astype(np.float32),
                               np.log(single / single.sum(1, keepdims=True)).astype(np.float32), np.log(rest), 0, 0)
    factors = tuple(lm.Softmax(pick.normal(size=(lm.ROWS, 32)).astype(np.float32)) for _ in range(2))
    # One text for every word that can follow "w3 w700", and what unknown words of each ending get.
    text = np.repeat(np.arange(len(names)), 3)
    flow = pa.array([w for name in names for w in ("w3", "w700", name)])
    found = lm._read(lm.Tokens(text, flow), vocabulary, factors, learn=False)
    last = found.log_share[2::3]
    total = np.exp(last[:slots]).sum() + (np.exp(last[slots:]) * (n[slots:] + 0.1)).sum()
    unseen = {e: np.exp(x) * 0.1 for e, x in zip(ending[slots:], last[slots:])}
    assert total + sum(unseen.values()) == pytest.approx(1, abs=0.01)


def test_nothing_to_learn_from_and_empty_table(docs):
    rows = lm.score_texts(docs, F.lit(False)).collect()
    assert {(r.likelihood.n_known, r.likelihood.train_tokens) for r in rows} == {(0, 0)}
    assert all(np.isfinite(r.likelihood.score) for r in rows)
    assert lm.score_texts(docs.where("doc_id < 0"), F.col("learn")).count() == 0
