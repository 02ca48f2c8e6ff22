"""Licence notices in documents by a trained paragraph classifier.

A notice is a line, or a paragraph of wrapped lines up to the next line without words. A naive Bayes
model over hashed one- and two-word n-grams tells licence families apart. It learns from short notices
of each family, from parts of them with words left out, and from all ordinary paragraphs of the corpus
as the "none" class, which it only has to count. The least probability that counts is calibrated on all
of them, too. A prediction is confirmed by comparison
with the family's notices; paragraphs that look like a licence but match no notice well are
"unknown". So are other versions and relatives of a licence, which share nearly all its words, and
notices that deny one.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.tables import corpus_table

#: Short public licence notices. The first family is the class of paragraphs without a licence.
NOTICES = {
    "none": (),
    "MIT": ("Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "you may not use this file except in compliance with the License. You may obtain "
                   "a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                "you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation, either version 3"),
    "BSD": ("Distributed under the BSD License.",
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    "CC-BY": ("Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC": ("Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                 "International License."),
}
FAMILIES = tuple(NOTICES)
#: Words that only the relatives of a licence have, or other versions of it.
RELATIVES = {
    "Apache-2.0": r"version 1\b|\bapache[ -]1",
    "GPL-3.0": r"\blesser\b|\blibrary general\b|\baffero\b|\b[al]gpl|^(?!.*(version 3|\bv3)).*(version [12]\b|\bv[12]\b)",
    "CC-BY": r"share-?alike|non-?commercial|no-?deriv|\bby-(sa|nc|nd)\b",
    "CC-BY-NC": r"share-?alike|no-?deriv|-(sa|nd)\b|^(?!.*(non-?commercial|\bby-nc\b))",
}
#: A denial that goes with a licence.
DENIED = r"\b(not|never|no longer) (being )?(released|licensed|distributed|available|covered|published)\b"
FEATURES = 1 << 12
#: All ordinary paragraphs together weigh as much as so many notices, or less if there are fewer.
ORDINARY = 2000
#: Share of ordinary paragraphs that may reach the least probability.
FALSE_ALARMS = 0.001
#: Share of a notice's n-grams that a paragraph must hold to confirm the family.
CONFIRMED = 0.7
#: The same, for a paragraph of several lines that the model does not take for a notice.
IN_FULL = 0.9
#: Every notice has one of these; paragraphs without any need no classifier.
CUES = r"(?i)licen[cs]|permission|permitted|redistribut|copyright|creative commons|\bcc[ -]by\b"
#: In lower case, every cue has one of these, which are found faster.
CUE_PARTS = ("licen", "permi", "redistribut", "copyright", "creative commons", "cc by", "cc-by")


def has_cue(text: Column) -> Column:
    """Whether a text matches ``CUES``."""
    likely = F.exists(F.array(F.lower(text)), lambda t: reduce(or_, [F.contains(t, F.lit(p)) for p in CUE_PARTS]))
    return likely & text.rlike(CUES)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.\-]+|[.](?=\s|$)"), lambda w: w != "")


def terms(text: Column) -> Column:
    """Hashes that stand for the ``ngrams`` of a text, which the model need not read as text."""
    words = F.transform(_words(text), lambda w: F.xxhash64(w))
    both = lambda h: F.greatest(F.size(h) - 1, F.lit(0))
    pairs = lambda h: F.zip_with(F.slice(h, 1, both(h)), F.slice(h, 2, both(h)), lambda a, b: F.xxhash64(a, b))
    return F.transform(F.array(words), lambda h: F.concat(h, pairs(h)))[0]


def ngrams(text: Column) -> Column:
    """Distinct words and pairs of neighbouring words, in lower case."""
    words = _words(text)
    pairs = lambda w: F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))),
                                 lambda a, b: F.concat_ws(" ", a, b))
    # As the element of an array, the words are split once, however often they are named.
    return F.transform(F.array(words), lambda w: F.array_distinct(F.concat(w, pairs(w))))[0]


def paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.posexplode(
        F.split(F.col(text_col).cast("string"), "\n")).alias("paragraph", "content")) \
        .where(F.trim("content") != "")


def candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, row, block, paragraph, wrapped, content): lines with a cue, and paragraphs of several lines.

    ``row`` and ``block`` tell which lines belong to a paragraph.
    """
    mark = "\x01"
    text = F.replace(F.col(text_col).cast("string"), F.lit(mark), F.lit(" "))
    blocks = F.split(F.regexp_replace(text, r"(?dm)^[^\p{L}\p{N}\n]*$", mark), mark)
    breaks = lambda t: F.length(t) - F.length(F.replace(t, F.lit("\n"), F.lit("")))
    cued = F.filter(F.transform("blocks", lambda b, i: F.struct(i.alias("i"), b.alias("b"))),
                    lambda x: F.replace(x["b"], F.lit("\n"), F.lit(" ")).rlike(CUES))
    placed = F.transform(cued, lambda x: F.struct(
        x["i"].alias("block"), F.split(x["b"], "\n").alias("lines"),
        breaks(F.array_join(F.slice("blocks", 1, x["i"]), "")).alias("first")))
    part = lambda number, wrapped, content: F.struct(
        number.cast("int").alias("paragraph"), F.lit(wrapped).alias("wrapped"), content.alias("content"))
    lines = F.transform("found.lines", lambda line, i: part(F.col("found.first") + i, False, line))
    whole = part(F.col("found.first") + F.when(F.col("found.block") > 0, 1).otherwise(0), True,
                 F.array_join("found.lines", " "))
    several = F.size(F.filter("found.lines", lambda line: F.trim(line) != "")) > 1
    return (docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                        blocks.alias("blocks"))
            .select("id", "row", F.explode(placed).alias("found"))
            .select("id", "row", "found.block", F.explode(
                F.when(several, F.array_append(lines, whole)).otherwise(lines)).alias("part"))
            .select("id", "row", "block", "part.*").where(F.col("content").rlike(CUES)))


def _examples(spark: SparkSession) -> DataFrame:
    """Every notice, and versions of it that lack each third, fourth or fifth word. An empty text stands
    for a corpus without ordinary paragraphs."""
    notices = spark.createDataFrame([(float(i), text) for i, family in enumerate(FAMILIES)
                                     for text in NOTICES[family] or ("",)], "label double, content string")
    gap = F.explode(F.array(*(F.struct(F.lit(n).alias("n"), F.lit(k).alias("k"))
                              for n in (3, 4, 5) for k in range(n))))
    thinned = notices.withColumn("gap", gap).withColumn("content", F.array_join(F.filter(
        F.split("content", " "), lambda _, i: i % F.col("gap.n") != F.col("gap.k")), " "))
    return notices.unionAll(thinned.drop("gap"))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, paragraph, family, probability, overlap) for every paragraph with a licence notice.

    ``paragraph`` is the number of the (first) line, from 0. A wrapped notice is reported once, unless
    one of its lines is enough to tell the family. ``overlap`` is the share of the best fitting
    notice's n-grams that the paragraph holds; below 0.7 the family is ``unknown``, as for relatives of
    a licence that has a family here. Null and empty texts have no paragraphs; repeated rows are reported
    each; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.col(text_col).cast("string")
    total = docs.agg(F.sum(1 + F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))))) \
        .first()[0] or 0
    ordinary = paragraphs(docs, id_col, text_col).where(~has_cue(F.col("content"))) \
        .select(F.lit(0.0).alias("label"), "content", F.lit(min(1.0, ORDINARY / max(1, total))).alias("weight"))
    counts = HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features")
    hashed = lambda df: counts.transform(df.withColumn("terms", terms(F.col("content"))))
    train = hashed(ordinary.unionAll(_examples(spark).withColumn("weight", F.lit(1.0))))
    model = NaiveBayes(weightCol="weight").fit(train.select("label", "features", "weight"))
    if model.numClasses < len(FAMILIES):
        raise ValueError("the model needs an example of every family")
    scored = lambda df: model.transform(hashed(df)).withColumn("p", vector_to_array("probability"))
    licensed = 1 - F.col("p")[0]
    # An exact percentile keeps every different value; rounded, there are few at any size of the corpus.
    cut = scored(ordinary).agg(F.percentile(F.round(licensed, 4), F.lit(1 - FALSE_ALARMS))).first()[0]
    cut = max(0.5, cut or 0)
    flat = F.replace(text, F.lit("\n"), F.lit(" "))
    lines = candidates(docs.where(has_cue(flat)), id_col, text_col)
    notices = spark.createDataFrame([(f, t) for f in FAMILIES for t in NOTICES[f]], "family string, t string")
    grams = {family: [] for family in FAMILIES}
    for family, found in notices.select("family", ngrams(F.col("t"))).collect():
        grams[family].append(found)
    held = lambda notice: F.size(F.array_intersect("ngrams", F.array(*map(F.lit, notice)))) / len(notice)
    overlaps = F.array(*(F.greatest(*map(held, grams[family]), F.lit(0.0), F.lit(0.0))
                         for family in FAMILIES))
    best = F.array_position(F.slice("p", 2, len(FAMILIES) - 1),
                            F.array_max(F.slice("p", 2, len(FAMILIES) - 1)))
    names = F.array(*map(F.lit, FAMILIES))
    named = names[F.col("best").cast("int")]
    other = F.col("content").rlike(f"(?i){DENIED}")
    for family, words in RELATIVES.items():
        other |= (named == family) & F.col("content").rlike(f"(?is){words}")
    block = Window.partitionBy("row", "block")
    of = lambda wrapped: F.collect_set(F.when((F.col("wrapped") == wrapped) & (F.col("family") != "unknown"),
                                              F.col("family"))).over(block)
    told = F.when(F.col("wrapped"), (F.col("family") != "unknown") & ~F.array_contains("by_line", F.col("family"))) \
        .otherwise((F.col("family") != "unknown") | (F.size("by_block") == 0))
    return (scored(lines.withColumn("ngrams", ngrams(F.col("content")))).withColumn("best", best).withColumn("overlaps", overlaps)
            .where((licensed > cut) | (F.col("wrapped") & (F.array_max("overlaps") >= IN_FULL)))
            # The other words of a long paragraph can mislead the model; the notice in it cannot.
            .withColumn("best", F.when(F.col("wrapped") & (F.col("overlaps")[F.col("best").cast("int")] < CONFIRMED),
                                       F.array_position("overlaps", F.array_max("overlaps")) - 1)
                        .otherwise(F.col("best")))
            .withColumn("overlap", F.col("overlaps")[F.col("best").cast("int")])
            .select("id", "row", "block", "wrapped", "paragraph",
                    F.when((F.col("overlap") >= CONFIRMED) & ~other, named)
                    .otherwise("unknown").alias("family"),
                    licensed.alias("probability"), "overlap")
            .withColumn("by_line", of(False)).withColumn("by_block", of(True)).where(told)
            .select("id", "paragraph", "family", "probability", "overlap"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph of a document that holds a licence notice, with its family."""
    return find_licenses(corpus_table(spark, tables_dir, "documents")) \
        .withColumnRenamed("id", "doc_id")
