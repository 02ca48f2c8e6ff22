"""Recurring lines by a log-template tree.

Boilerplate repeats from document to document with small changes: a number, a date, a name. As in
log parsing, lines are sorted into a tree of fixed depth by their number of words and their first
words; words with digits count as variable. The lines of a leaf are divided by the words they
share until most lines of a group have the same words at most places. These words form the
template, and the other places are variable fields. Lines of a template found in many documents
are dropped. Lines that recur word by word are templates without variable fields.

Words after the first ones are kept as one character each, a hash code, so a leaf's lines can be
compared without carrying their text around.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.tables import corpus_table, free_name, numbered
from skyledger.session import scratch_root

#: Leading words that lead to a leaf.
DEPTH = 3
#: Documents in which a template has to occur.
LEAST_DOCUMENTS = 10
#: Shorter lines have no variable fields: they are dropped only if they recur word for word.
LEAST_WORDS = 4
#: Share of a group's lines that fix a word at its place, and of the places that must be fixed.
FIXED_SHARE, FIXED_PLACES = 0.5, 0.6
#: Share of a template's fixed places at which a line may have another word.
MISSES = 0.2

_VARIABLE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


def parse_lines(texts: DataFrame) -> DataFrame:
    """(row, text) to (row, line, key, leaf, codes): one row per line that is not blank.

    Short lines and lines made up mostly of words with digits, such as rows of figures, have no
    variable fields. Their key stands for the line as it is, and leaf and codes are null.
    """
    split = lambda line: F.split(F.trim(line), r"[ \t\r\x0B\f]+")
    masked = F.when(F.col("content").rlike("[0-9]"), F.regexp_replace("content", _VARIABLE, "*")) \
        .otherwise(F.col("content"))
    code = lambda w: F.char(F.pmod(F.hash(w), F.lit(94)) + 33)
    varies = (F.size("words") >= LEAST_WORDS) \
        & (F.size(F.array_remove("words", "*")) >= FIXED_PLACES * F.size("words"))
    return (texts.select("row", F.posexplode(F.split("text", "\n")).alias("line", "content"))
            .where(F.col("content").rlike(r"[^ \t\r\x0B\f]"))
            .select("row", "line", "content", split(masked).alias("words"))
            .withColumn("varies", varies)
            .withColumn("words", F.when(F.col("varies"), F.col("words")).otherwise(split("content")))
            .select("row", "line",
                    F.struct(F.xxhash64("words").alias("a"), F.hash("words").alias("b")).alias("key"),
                    F.when(F.col("varies"), F.xxhash64(F.size("words"), F.slice("words", 1, DEPTH)))
                    .alias("leaf"),
                    F.when(F.col("varies"), F.array_join(F.transform("words", code), "")).alias("codes")))


def recurring_keys(lines: DataFrame, least_documents: int) -> DataFrame:
    """The keys of all lines whose template occurs in enough documents.

    A document counts once for each different line that it has of a template.
    """
    variants = (lines.groupBy("key", "leaf", "codes", "row").agg(F.lit(1).alias("one"))
                .groupBy("key", "leaf", "codes").agg(F.count("*").alias("documents")).checkpoint())
    exact = variants.where(F.col("documents") >= least_documents).select("key")
    leaves = variants.where("leaf IS NOT NULL").groupBy("leaf") \
        .agg(F.sum("documents").alias("total"), F.count("*").alias("variants")) \
        .where((F.col("total") >= least_documents) & (F.col("variants") > 1)).select("leaf")
    crowded = variants.join(leaves, "leaf").checkpoint()
    templates = leaf_templates(crowded, least_documents)
    held = F.filter("templates", lambda fixed: fits(F.col("codes"), fixed))
    fitting = crowded.join(templates, "leaf").select("key", "leaf", "documents", F.explode(held).alias("fixed"))
    found = fitting.groupBy("leaf", "fixed").agg(F.sum("documents").alias("total")) \
        .where(F.col("total") >= least_documents).select("leaf", "fixed")
    return exact.unionAll(fitting.join(found, ["leaf", "fixed"]).select("key")).distinct()


def has_word(codes: Column, place: Column) -> Column:
    return F.substr(codes, place["pos"] + 1, F.lit(1)) == place["col"]


def fits(codes: Column, fixed: Column) -> Column:
    """Whether a line has the words of a template, apart from a few."""
    return F.size(F.filter(fixed, lambda p: ~has_word(codes, p))) <= MISSES * F.size(fixed)


def leaf_templates(crowded: DataFrame, least_documents: int) -> DataFrame:
    """(leaf, templates): the fixed places of every template that lines of a leaf may have.

    A group of lines, at first a whole leaf, has a template if most of its lines share enough
    words. The lines that do not fit it are divided: each goes with those that share its most
    frequent word. Like the leading words, the words that led to a group do not count towards
    its template. This ends when no word is left that enough documents share.
    """
    spark = crowded.sparkSession
    lines = crowded.select("leaf", F.col("leaf").alias("part"), "codes", "documents",
                           F.array().cast("array<int>").alias("led"))
    found = []
    while not lines.isEmpty():
        totals = lines.groupBy("part").agg(F.sum("documents").alias("total"))
        seen = (lines.select("part", "documents", F.posexplode(F.split("codes", "")))
                .where(F.col("pos") >= DEPTH).groupBy("part", "pos", "col").agg(F.sum("documents").alias("n"))
                .where(F.col("n") > FIXED_SHARE * least_documents)
                .groupBy("part").agg(F.sort_array(F.collect_list(F.struct("n", "pos", "col"))).alias("seen")))
        free = lambda places: F.filter(places, lambda p: ~F.array_contains("led", p["pos"]))
        common = F.filter("seen", lambda p: p["n"] > FIXED_SHARE * F.col("total"))
        fixed = F.array_sort(F.transform(common, lambda p: F.struct(p["pos"].alias("pos"), p["col"].alias("col"))))
        places = F.length("codes") - DEPTH - F.size("led")
        parts = (lines.join(totals.join(seen, "part"), "part").withColumn("fixed", fixed)
                 .withColumn("whole", (places > 0) & (F.size(free(common)) >= FIXED_PLACES * places))
                 .withColumn("fits", F.col("whole") & fits(F.col("codes"), F.col("fixed"))).checkpoint())
        found.append(parts.where("whole").select("leaf", "fixed").distinct())
        own = F.array_max(F.filter(free("seen"), lambda p: (p["n"] < F.col("total")) & has_word(F.col("codes"), p)))
        lines = (parts.where("NOT fits").withColumn("own", own).where("own IS NOT NULL")
                 .select("leaf", F.xxhash64("part", "own.pos", "own.col").alias("part"), "codes", "documents",
                         F.array_append("led", F.col("own.pos")).alias("led")).checkpoint())
    none = spark.createDataFrame([], "leaf long, fixed array<struct<pos: int, col: string>>")
    return reduce(DataFrame.unionAll, found, none).groupBy("leaf") \
        .agg(F.collect_set("fixed").alias("templates"))


def drop_recurring_lines(docs: DataFrame, text_col: str = "text", into: str = "lines",
                         least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``docs`` without recurring lines, with a struct column ``into``: total, dropped.

    Every occurrence is dropped, the first one too; blank lines stay. A null text stays null and has no lines; an
    empty text has one. Repeated rows count as different documents. An empty table gives an
    empty result. ``docs`` must be a stored table (see ``numbered``).
    """
    scratch_root(docs.sparkSession)
    row, found = free_name(docs, "row"), free_name(docs, "found")
    rows = numbered(docs, row)
    texts = rows.select(F.col(row).alias("row"), F.col(text_col).cast("string").alias("text"))
    lines = parse_lines(texts).checkpoint()
    drops = (lines.select("row", "line", "key").join(recurring_keys(lines, least_documents), "key")
             .groupBy("row").agg(F.collect_set("line").alias("lines"))
             .select(F.struct("row", "lines").alias(found)))
    every = F.split(text_col, "\n")
    kept = F.array_join(F.filter(every, lambda _, i: ~F.array_contains(f"{found}.lines", i)), "\n")
    return (rows.join(drops, F.col(row) == F.col(f"{found}.row"), "left")
            .withColumn(into, F.struct(
                F.when(F.col(text_col).isNull(), 0).otherwise(F.size(every)).alias("total"),
                F.coalesce(F.size(f"{found}.lines"), F.lit(0)).alias("dropped")))
            .withColumn(text_col, F.when(F.col(found).isNull(), F.col(text_col)).otherwise(kept))
            .drop(row, found))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without recurring lines, with its number of lines and of dropped ones."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs).select(
        "doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"),
        "text")
