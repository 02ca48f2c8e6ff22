"""Fill-in-the-middle examples against a plain version, and the way back to the text."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import infilling

#: Made up for the test, with characters of one to four bytes.
TEXTS = [None, "", " ", "a", "é", "Plain words, and 2 numbers.", "日本語 and Übung", "x😀y" * 50, "has a <M> mark",
         "<P", "S><", "naïve\n\tcafé " * 9000, "a" * 200_000, "\x00\x1f", "é"]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    one, two, cut, order = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(tokens)
    if not text or re.search("<[PSM]>", text) or cut % 100 >= 90:
        return n, "plain", None, None, text
    first, last = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = ("".join(tokens[a:b]) for a, b in ((0, first), (first, last), (last, n)))
    if order % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_version_and_restores_the_text(spark):
    pick = random.Random(5)
    texts = TEXTS + ["".join(pick.choices("ab <>PSMé日😀\n", k=pick.randrange(40))) for _ in range(400)]
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, n string")
    made = infilling.fill_in_middle(docs).withColumn("back", infilling.restored(F.col("infilling"))).collect()
    assert len(made) == len(rows) + 5 and {r.n for r in made} == {"kept"}
    for r in made:
        assert tuple(r.infilling) == expected(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert {r.infilling.form for r in made} == {"plain", "psm", "spm"}


def test_cuts_across_blocks(monkeypatch):
    monkeypatch.setattr(infilling, "BLOCK", 7)
    text = "naïve café 日本 <abc> xyz😀" * 20
    raw = text.encode()
    tokens = infilling.Tokens(np.frombuffer(raw, np.uint8))
    starts = [m.start() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text)] + [len(text)]
    assert tokens.count == len(starts) - 1
    for token, start in enumerate(starts):
        assert tokens.byte(token) == len(text[:start].encode())
        assert tokens.character(tokens.byte(token)) == start


def test_empty_table_null_ids_and_taken_name(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert infilling.fill_in_middle(docs).count() == 0
    odd = spark.createDataFrame([(None, "some text")], "doc_id long, text string")
    assert infilling.fill_in_middle(odd).first().infilling.n == 3
    with pytest.raises(ValueError):
        infilling.fill_in_middle(docs.withColumnRenamed("text", "infilling"), text_col="infilling")
