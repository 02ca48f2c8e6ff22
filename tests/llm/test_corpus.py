"""Corpus operators against brute force on small tables, odd rows included.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import (decontamination, exact_dedup, licenses, line_dedup, mixing, near_dedup,
                           suffix_dedup, toxicity, url_filter)
from skyledger.llm import words as wd


def words(n, seed):
    pick = random.Random(seed)
    return [f"{pick.choice('bdfgklmnprst')}{pick.choice('aeiou')}{pick.randrange(500)}" for _ in range(n)]


LONG = words(300, 1)
EDITED = [w if i % 60 else "new" for i, w in enumerate(LONG)]
TEXTS = [" ".join(LONG), " ".join(LONG) + "\n", " ".join(EDITED), None, "", " \t", "one", "one", "é ü",
         " ".join(words(200, 2) + LONG[40:140]), "in " * 700, "in " * 700, " ".join(words(3000, 3))]


@pytest.fixture
def docs(spark, tmp_path):
    """Odd rows: null and repeated ids, and a column named like those the operators add."""
    ids = [None, 1, 2, 3, 3, *range(5, len(TEXTS))]
    rows = [(i, t, ["a", "b", None][k % 3], k) for k, (i, t) in enumerate(zip(ids, TEXTS))]
    path = str(tmp_path / "docs.parquet")
    spark.createDataFrame(rows, "doc_id long, text string, source string, row int") \
        .coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def test_exact_copies(docs):
    found = {r.row: r.copies for r in exact_dedup.mark_copies(docs).collect()}
    groups = Counter("".join((t or "").split()) for t in TEXTS)
    assert [found[k].group_size for k in range(len(TEXTS))] == \
        [groups["".join((t or "").split())] for t in TEXTS]
    assert found[1].kept and not found[0].kept  # the longer one stays
    assert exact_dedup.drop_copies(docs).count() == len(groups)


def test_near_copies(docs):
    found = {r.row: r.near for r in near_dedup.mark_near_copies(docs).collect()}
    assert [found[k].class_size for k in range(len(TEXTS))] == [3, 3, 3, 1, 1, 1, 2, 2, 1, 1, 2, 2, 1]
    assert near_dedup.drop_near_copies(docs).columns == docs.columns


def test_near_copies_around_one_text(spark, tmp_path):
    """Copies with few to many edits, near the threshold from each other, against all pairs."""
    pick = random.Random(7)
    texts = []
    for k in range(150):
        text = words(150, 5)[:150 - pick.choice([0, 0, 0, 12, 25])]
        for _ in range(k % 9):
            text[pick.randrange(len(text))] = f"edit{pick.randrange(3)}"
        texts.append(text)
    bags = [Counter(tuple(t[i:i + 5]) for i in range(len(t) - 4)) for t in texts]
    label = list(range(len(texts)))
    for a, x in enumerate(bags):
        for b, y in enumerate(bags[:a]):
            if (x & y).total() >= 0.8 * (x | y).total() and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if v == high else v for v in label]
    path = str(tmp_path / "copies.parquet")
    spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string") \
        .write.parquet(path)
    found = near_dedup.mark_near_copies(spark.read.parquet(path)).collect()
    assert len(set(label)) > 5
    assert {r.doc_id: r.near.class_id for r in found} == dict(enumerate(label))


def test_signatures_estimate_multiset_similarity():
    codes = np.arange(1, 301, dtype=np.uint64) * np.uint64(2**40 + 7)
    a, b = np.full(300, 3), np.where(np.arange(300) % 2, 3, 5)
    text = np.repeat([0, 1], 300)
    signs = near_dedup.bag_signatures(text, np.tile(codes, 2), np.concatenate([a, b]), 2, 2048)
    assert abs(np.mean(signs[0] == signs[1]) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_repeated_strings(docs, monkeypatch):
    data = [(t or "").encode() for t in TEXTS]
    count = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    want = {}
    for k, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 399):
            if count[d[i:i + 400]] > 1:
                gone[i:i + 400] = True
        want[k] = hashlib.sha256(np.frombuffer(d, np.uint8)[~gone].tobytes()).hexdigest()
    for most in (suffix_dedup.MOST_SORTED, 1):  # by sorting, and by counting
        monkeypatch.setattr(suffix_dedup, "MOST_SORTED", most)
        found = suffix_dedup.cut_repeats(docs).collect()
        assert {r.row: hashlib.sha256(r.repeats.kept).hexdigest() for r in found} == want


def test_suffix_order_is_the_sorted_order():
    data = np.frombuffer(bytes(random.Random(4).choices(b"\x01\x02\x03", k=2000)) + b"\0", np.uint8)
    raw = data.tobytes()
    assert suffix_dedup.suffix_order(data, np.arange(2000)).tolist() == \
        sorted(range(2000), key=lambda i: raw[i:])


@pytest.mark.parametrize("text, distance", [
    ("Q: What is the capital of France? A", 0), ("what is the capitol of france? a", 1), ("what is the capital of spain?", None),
    ("somewhat is the capital of france?", None)])
def test_short_items_with_a_typo(text, distance):
    find = decontamination.leak_finder([(7, "what is the capital of france?"), (8, "is")])
    assert [(i, d) for i, d, _ in find(decontamination.plain(text)) if i == 7] == \
        ([] if distance is None else [(7, distance)])


def test_leaks(spark, docs):
    item = " ".join(LONG[50:80])
    typo = item.replace("a", "o", 1)
    items = spark.createDataFrame([(1, item.upper()), (2, typo), (3, None), (4, "one"), (5, "x" * 90)],
                                  "item_id long, text string")
    found = {(r.id, r.item): r.distance for r in decontamination.find_leaks(docs, items).collect()}
    assert found[1, 1] == 0 and found[1, 2] == 1 and {i for _, i in found} == {1, 2, 4}
    short = spark.createDataFrame([(1, "What is the capital of France?"), (2, "is the cap"), (3, "")],
                                  "item_id long, text string")
    asked = spark.createDataFrame([(1, "Q: what is  the capital of France? Paris")], "doc_id long, text string")
    assert [tuple(r) for r in decontamination.find_leaks(asked, short).collect()] == [(1, 1, 0, 33)]
    assert decontamination.best_distance("abcd", "xxabxcdxx") == (1, 7)
    assert decontamination.drop_leaks(docs, items).columns == docs.columns


def test_mix(docs):
    mix = mixing.plan_mix(docs)
    taken = mixing.taken_words(mix).collect()
    assert len(taken) == len(TEXTS) and all(r.taken <= 3 * r.size for r in taken)
    total = sum(len((t or "").split()) for t in TEXTS)
    assert abs(sum(s.target for s in mix.shares) - total) < 1e-6 * total
    words_out = sum(len(r.text.split()) for r in mixing.mixed_blocks(docs).collect())
    assert words_out == sum(r.taken for r in taken)
    size = np.full(1000, 1000)
    assert sorted(mixing.permuted(np.arange(1000), size, np.full(1000, 3))) == list(range(1000))


def test_toxicity_on_unseen_texts():
    texts, toxic = [], []
    for i in range(1200):
        own = words(60, i + 10)
        if i % 4 == 0:
            own[i % 60] = ["vilest", "vilely"][i % 3 % 2]
        texts.append(" ".join(own))
        toxic.append(int(i % 4 == 0))
    model = toxicity.train(pa.array(texts[:900]), np.array(toxic[:900]))
    scores = np.concatenate([toxicity.logits(model, f) - model.cuts[f.language]
                             for f in map(toxicity.features, wd.slices(pa.array(texts[900:])))])
    assert np.mean((scores >= 0) == np.array(toxic[900:])) > 0.97


def test_url_verdicts(spark):
    canonical = '<link rel="canonical" href="http://a.com/de/1">'
    refresh = '<meta http-equiv="refresh" content="0; url=http://b.org/fr/2">'
    rules = (*url_filter.RULES, url_filter.Rule("example.com", "/", "allow"),
             url_filter.Rule("a.com", "/de/", "block"))
    pages = [(1, "http://X.example.NET/en/1", None), (2, "https://c.com/1", canonical),
             (3, "https://d.com/1", canonical + refresh), (4, None, None), (5, "mailto:x", ""),
             (6, "http://a.com/de/1", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.id: r for r in url_filter.judge_pages(table, url_filter.alias_links(table), rules).collect()}
    assert (found[1].host, found[1].rule) == ("x.example.net", "example.net/en/")
    # Page 3 ties the blocked page to an allowed one, and allowed addresses win.
    assert [found[i].verdict for i in range(1, 7)] == ["allow"] * 5 + ["block"]
    alone = url_filter.judge_pages(table, url_filter.alias_links(table.where("page_id != 3")), rules)
    assert {r.id: r.verdict for r in alone.collect()}[2] == "block"


def test_relative_aliases(spark):
    targets = {"/de/1": "a.com/de/1", "page.html": "a.com/x/page.html", "//b.org/fr/2": "b.org/fr/2",
               "../up?q=1": "a.com/up?q=1", "./z/../w": "a.com/x/w", "?p=2": "a.com/x/y?p=2",
               "https://c.com/3": "c.com/3"}
    pages = [("http://a.com/x/y", f'<link rel="canonical" href="{t}">') for t in targets]
    pages.append(("http://e.com", '<meta http-equiv="refresh" content="0; url=home">'))
    links = url_filter.alias_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert {(r.address, r.target) for r in links} == \
        {("a.com/x/y", t) for t in targets.values()} | {("e.com", "e.com/home")}


def test_recurring_lines(spark, tmp_path):
    own = [" ".join(words(8, k)) for k in range(30)]
    rows = [(k, f"{own[k]}\nPage {k} of this site was saved today by {own[k].split()[0]}\nshort") for k in range(30)]
    spark.createDataFrame([*rows, (None, None), (31, "")], "doc_id long, text string") \
        .write.parquet(str(tmp_path / "d"))
    found = line_dedup.drop_recurring_lines(spark.read.parquet(str(tmp_path / "d"))).collect()
    assert {r.doc_id: r.text for r in found} == \
        {None: None, 31: ""} | {k: own[k] for k in range(30)}


def test_templates_with_equal_beginnings(spark, tmp_path):
    """Two templates and ordinary lines in one leaf; ordinary lines share their leading words only."""
    letters = lambda text: text.translate(str.maketrans("0123456789", "abcdefghij"))
    name = [letters(w) for w in words(60, 8)]
    lines = [f"You can also subscribe to our weekly letter about {n}" for n in name[:14]]
    lines += [f"You can also find more stories of this kind under {n}" for n in name[14:28]]
    lines[3] = lines[3].replace("weekly", "monthly")
    prose = [" ".join(["You can also", *map(letters, words(7, k + 50))]) for k in range(40)]
    prose += [f"I don't know {n}" for n in name[28:]]
    rows = list(enumerate(lines + prose))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "d"))
    found = line_dedup.drop_recurring_lines(spark.read.parquet(str(tmp_path / "d"))).collect()
    assert {r.doc_id for r in found if r.lines.dropped} == set(range(28))


def test_recurring_short_lines_and_figures(spark, tmp_path):
    """Lines that recur word for word go whatever their length or digits; others of the kind stay."""
    rows = [(k, f"All rights reserved.\n\nRoom {k}\n555 0100 555 0199 ext 7\n{k} {k + 1} {k + 2} {k + 3} sum")
            for k in range(12)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "d"))
    found = line_dedup.drop_recurring_lines(spark.read.parquet(str(tmp_path / "d"))).collect()
    assert {r.doc_id: r.text for r in found} == \
        {k: f"\nRoom {k}\n{k} {k + 1} {k + 2} {k + 3} sum" for k in range(12)}


def test_licenses(spark):
    rows = [(k, "\n".join(" ".join(words(12, 100 * k + i)) for i in range(20))) for k in range(20)]
    rows += [(50, "intro\nReleased under the MIT License."), (51, None), (52, ""),
             (53, "Licensed under the Apache License, Version 2.0.")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.id, r.paragraph, r.family) for r in found} == {(50, 1, "MIT"), (53, 0, "Apache-2.0")}


def test_licenses_are_learnt_from_every_paragraph(spark):
    """However many paragraphs there are, it does not matter which documents they are in."""
    rows = [(k, "\n".join(" ".join(words(8, 100 * k + i)) for i in range(60))) for k in range(100)]
    rows += [(500, "Released under the MIT License.")]
    found = [licenses.find_licenses(spark.createDataFrame([(k + more, text) for k, text in rows],
                                                          "doc_id long, text string")).collect()
             for more in (0, 1000)]
    assert [r.family for r in found[0]] == ["MIT"]
    assert [r.probability for r in found[1]] == pytest.approx([r.probability for r in found[0]], rel=1e-12)


def test_relatives_of_a_license(spark):
    gnu = ("you can redistribute it and/or modify it under the terms of the GNU {} General Public License as "
           "published by the Free Software Foundation, either version {} of the License, or (at your option) "
           "any later version.")
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    notices = [(gnu.format("", 3), "GPL-3.0"), (gnu.format("", 2), "unknown"), (gnu.format("Lesser", 3), "unknown"),
               (gnu.format("Affero", 3), "unknown"), (cc.format(""), "CC-BY"), (cc.format("-NonCommercial"), "CC-BY-NC"),
               (cc.format("-ShareAlike"), "unknown"), (cc.format("-NoDerivatives"), "unknown"),
               ("Released under the MIT License.", "MIT"),
               ("This software is not released under the MIT License.", "unknown")]
    rows = [(i, text.replace("  ", " ")) for i, (text, _) in enumerate(notices)]
    rows += [(100 + k, " ".join(words(20, k))) for k in range(60)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.family for r in found} == {i: family for i, (_, family) in enumerate(notices)}


def test_wrapped_licenses(spark):
    """Notices wrapped as in licence files and source headers."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    rows = [(k, "\n".join(" ".join(words(12, 100 * k + i)) for i in range(20))) for k in range(20)]
    rows += [(50, f"A title\n\n{mit}\n\nThe end"), (51, bsd), (52, f"/*\n * A program\n *\n{gpl}\n */\ncode")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.id, r.paragraph, r.family) for r in found} == {(50, 2, "MIT"), (51, 0, "BSD"), (52, 3, "GPL-3.0")}


def test_words_for_the_licence_model_are_split_once(spark):
    rows = spark.createDataFrame([("The MIT License. the",)], "t string") \
        .select(licenses.ngrams(F.col("t")).alias("grams"))
    assert sorted(rows.first()[0]) == ["license", "license the", "mit", "mit license", "the", "the mit"]
    assert rows._jdf.queryExecution().analyzed().toString().count("split(lower(") == 1


def test_the_licence_model_reads_hashes_of_words_and_pairs(spark):
    """One hash for each word and each pair of neighbours, equal where the words are."""
    texts = ["The MIT License. the", "mit license", "", ", one", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string") \
        .select(licenses.terms(F.col("t")).alias("terms"), licenses.ngrams(F.col("t")).alias("grams")).collect()
    assert [None if r.terms is None else len(r.terms) for r in rows] == [7, 3, 0, 1, None]
    assert all(len(set(r.terms)) == len(r.grams) for r in rows[:4])
    assert set(rows[1].terms) < set(rows[0].terms)


def test_cues_are_found_in_any_case(spark):
    texts = ["The LICENCE", "licensed", "Permitted", "permit", "a CC-BY work", "acc by", "cc by", "Creative  Commons", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(licenses.has_cue(F.col("t"))).collect()
    assert [r[0] for r in rows] == [True, True, True, False, True, False, True, False, False, None]
