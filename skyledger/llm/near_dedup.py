"""Near copies by weighted MinHash (BagMinHash), banding and exact multiset overlap.

A document is the multiset of its five-word shingles. Every shingle owns a Poisson process over
(time, weight); a document with ``w`` occurrences of it sees the points below weight ``w``. The
weight axis is cut at 1, 2, 4, 8, ..., each piece with a process of its own, and only the piece
that holds ``w`` has to be thinned. Points fall on random registers, which keep the earliest one:
two registers agree with a probability equal to the weighted Jaccard similarity. Generation stops
once every register is full, so the work hardly depends on the number of registers.

Documents with equal words share one representative. Registers are grouped into bands; texts
that agree on a band are candidates. To form no pairs within large groups, each text is first
compared with the first text of its bands only. Where a band still holds texts of different
classes, each is compared with the band's most typical text, the pivot, whose shingles most other
texts have. Two texts that are near each other differ from the pivot in mostly the same shingles,
so only texts that share a rare difference are compared with one another. Every pair of
candidates is thus compared, known to be in one class, or known to be too different, and no link
is lost to a limit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import words as wd
from skyledger.llm.tables import corpus_table, free_name, numbered
from skyledger.operators.graph import connected_components
from skyledger.session import checkpointed, scratch_root

SIMILARITY = 0.8
#: Shingles in which two texts of that similarity differ, as a share of their joint size.
SPREAD = (1 - SIMILARITY) / (1 + SIMILARITY)
BANDS, ROWS = 24, 4
#: Texts whose shingles one task reads.
BAGS_PER_TASK = 5000


def bag_signatures(text: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n_texts: int,
                   registers: int) -> np.ndarray:
    """Earliest point per register (inf: text without shingles), one row per text."""
    best = np.full((n_texts, registers), np.inf)
    total = np.bincount(text, counts, n_texts)
    horizon = registers * (math.log(registers) + 3) / np.maximum(total, 1)
    open_texts = np.flatnonzero(total > 0)
    while len(open_texts):
        mine = np.isin(text, open_texts) if len(open_texts) < n_texts else slice(None)
        t, h, c = text[mine], hashes[mine], counts[mine]
        low = 0
        while len(t):
            high = max(1, 2 * low)
            rate = high - low
            seed = wd.mix(h + np.uint64(high))
            at, owner, weight = np.zeros(len(t)), t, c
            while len(at):
                seed = wd.mix(seed + np.uint64(0x632BE59BD9B4E019))
                at = at - np.log(wd.uniform(seed)) / rate
                early = at <= horizon[owner]
                at, owner, weight, seed = at[early], owner[early], weight[early], seed[early]
                mark = wd.mix(seed ^ np.uint64(0xD1B54A32D192ED03))
                seen = low + rate * wd.uniform(mark) < weight
                slot = (mark[seen] & np.uint64(0xFFF)) % np.uint64(registers)
                np.minimum.at(best, (owner[seen], slot.astype(np.int64)), at[seen])
            low = high
            more = c > low
            t, h, c = t[more], h[more], c[more]
        open_texts = open_texts[np.isinf(best[open_texts]).any(axis=1)]
        horizon[open_texts] *= 2
    return best


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, text) to (row, two hashes of the word sequence, one hash per band)."""
    for batch in batches:
        for part in wd.slices(batch.column(1)):
            words = wd.find_words(part)
            hashes = wd.word_hashes(part, words)
            n = len(part.offsets) - 1
            keep = np.diff(words.bounds) > 0
            text = np.repeat(np.arange(n), np.diff(words.bounds))
            place = np.arange(len(hashes)) - words.bounds[text]
            keys = []
            for salt in (1, 2):
                terms = wd.mix(wd.mix(hashes + np.uint64(salt)) + place.astype(np.uint64))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
                keys.append((sums[words.bounds[1:]] - sums[words.bounds[:-1]]).view(np.int64)[keep])
            grams, bounds = wd.shingles(hashes, words.bounds)
            owner = np.repeat(np.arange(n), np.diff(bounds))
            best = bag_signatures(*wd.occurrences(owner, grams), n, BANDS * ROWS)[keep]
            bits = best.view(np.uint64).reshape(-1, BANDS, ROWS)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bits.shape[:2])
            for k in range(ROWS):
                bands = wd.mix(bands * np.uint64(31) + bits[:, :, k])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(part.first, n).filter(pa.array(keep)),
                pa.array(keys[0]), pa.array(keys[1]),
                wd.list_array(bands.reshape(-1).view(np.int64), np.arange(keep.sum() + 1) * BANDS),
            ], names=["row", "key1", "key2", "bands"])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, text) to (row, its shingles as sorted 32-bit codes, repeats told apart)."""
    for batch in batches:
        for part in wd.slices(batch.column(1)):
            words = wd.find_words(part)
            grams, bounds = wd.shingles(wd.word_hashes(part, words), words.bounds)
            n = len(part.offsets) - 1
            text, hashes, counts = wd.occurrences(np.repeat(np.arange(n), np.diff(bounds)), grams)
            repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            codes = wd.mix(np.repeat(hashes, counts) + repeat.astype(np.uint64)) >> np.uint64(32)
            codes = np.sort(codes | np.repeat(text, counts).astype(np.uint64) << np.uint64(32))
            data = codes.astype(np.uint32)
            bags = [data[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first, n), pa.array(bags, pa.binary())],
                names=["row", "bag"])


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, bag) to (row, code), one row per shingle."""
    for batch in batches:
        for row, bag in zip(batch.column(0), batch.column(1)):
            codes = np.frombuffer(bag.as_buffer(), np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(codes), row.as_py())), pa.array(codes)], names=["row", "code"])


def _shared_mass(bags: DataFrame) -> DataFrame:
    """(row, size, shared, usual): shingles of each text, those that another text has too, and
    how many texts have one on average (0 for its own)."""
    codes = bags.mapInArrow(_codes, "row long, code int")
    common = codes.groupBy("code").count().where("count > 1")
    shared = codes.join(common, "code").groupBy("row") \
        .agg(F.count("*").alias("shared"), F.sum("count").alias("met"))
    return (bags.select("row", (F.octet_length("bag") / 4).alias("size")).join(shared, "row")
            .select("row", "size", "shared", (F.col("met") / F.col("size")).alias("usual")))


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, codes of a from rare to common, bag of b) to the first codes that tell a from b.

    Codes that only ``a`` has come first, then those that only ``b`` has. ``place`` counts them,
    ``differ`` is their number, ``size`` that of ``a``, and ``far`` says that the two are no link.
    """
    for batch in batches:
        for a, b, x, y in zip(*batch.columns):
            x, y = np.asarray(x.values), np.frombuffer(y.as_buffer(), np.int32)
            codes = np.concatenate([x[~np.isin(x, y)], np.setdiff1d(y, x)])
            both, n = len(x) + len(y), len(codes)
            far = n > SPREAD * both
            most = (n + SPREAD * (both if far else len(x) - len(y))) / 2
            codes = codes[:math.floor(most) + 1]
            fill = lambda value, kind: pa.array(np.full(len(codes), value), kind)
            yield pa.RecordBatch.from_arrays(
                [fill(a.as_py(), pa.int64()), fill(b.as_py(), pa.int64()), pa.array(codes),
                 pa.array(np.arange(len(codes))), fill(n, pa.int64()), fill(len(x), pa.int64()),
                 fill(far, pa.bool_())],
                names=["row", "pivot", "code", "place", "differ", "size", "far"])


def _apart(classes: DataFrame, tried: DataFrame, bags: DataFrame) -> DataFrame:
    """Pairs (a, b) of rows of different classes that can be links, among rows tried with one text.

    Let D be the codes that tell a text from that common text, the pivot. Links differ in at most
    a ninth of their joint size, so they share at least half of what their two D have beyond
    that. If one of them is no link of the pivot this is at least one code, and with the codes in
    one order the first shared one stands early in both D. Rare codes go first: edits made to one
    copy alone meet no other text.
    """
    codes = bags.join(classes.select("row"), "row").mapInArrow(_codes, "row long, code int")
    ordered = (codes.join(codes.groupBy("code").count(), "code").groupBy("row")
               .agg(F.sort_array(F.collect_list(F.struct("count", "code"))).alias("codes"))
               .select(F.col("row").alias("a"), F.col("codes.code").alias("codes")))
    found = checkpointed(
        tried.join(ordered, "a").join(bags.select(F.col("row").alias("b"), "bag"), "b")
        .select("a", "b", "codes", "bag")
        .mapInArrow(_differences, "row long, pivot long, code int, place long, differ long, "
                                  "size long, far boolean")
        .join(classes, "row"))
    other = found.select("pivot", "code", *(F.col(c).alias(f"{c}_b") for c in (
        "row", "class", "place", "differ", "size", "far")))
    shared = (F.col("differ") + F.col("differ_b") - SPREAD * (F.col("size") + F.col("size_b"))) / 2
    return (found.where("far").join(other, ["pivot", "code"])
            .where("class != class_b AND (NOT far_b OR row_b < row)")
            .where((F.col("place") + shared <= F.col("differ") + 1e-6)
                   & (F.col("place_b") + shared <= F.col("differ_b") + 1e-6))
            .select(F.greatest("row", "row_b").alias("a"), F.least("row", "row_b").alias("b"))
            .distinct())


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b, bag_a, bag_b) whose multiset Jaccard similarity reaches the threshold."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
            least, most = sorted((len(x), len(y)))
            if least < SIMILARITY * most:
                keep.append(False)
                continue
            both = np.sort(np.concatenate([x, y]), kind="stable")
            shared = np.count_nonzero(both[1:] == both[:-1])
            keep.append(shared >= SIMILARITY * (least + most - shared))
        yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(keep, pa.bool_()))
                                          for i in (0, 1)], names=["a", "b"])


def _links(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs (a, b) of rows that are similar enough, by their whole texts."""
    side = lambda end: bags.select(F.col("row").alias(end), F.col("bag").alias(f"bag_{end}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "bag_a", "bag_b")
            .mapInArrow(_similar, "a long, b long"))


def _joined(links: DataFrame) -> DataFrame:
    """Links as memberships: each link's group is its first end."""
    return links.select(F.col("b").alias("g"), F.explode(F.array("a", "b")).alias("row"))


def _gathered(links: DataFrame) -> DataFrame:
    """(row, class) for all ends of links: the least row among the neighbours of a common neighbour.

    One pass brings nearly all copies together. Rows of one class are always connected, but not all
    connected rows have one class yet."""
    members = _joined(links).distinct()
    least = members.groupBy("g").agg(F.min("row").alias("least"))
    return members.join(least, "g").groupBy("row").agg(F.min("least").alias("class"))


def _named(links: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between rows as links between their classes, without those inside a class."""
    for end in ("a", "b"):
        links = (links.join(classes.toDF(end, "class"), end, "left")
                 .withColumn(end, F.coalesce("class", end)).drop("class"))
    return links.select("a", "b").where("a != b").distinct()


def mark_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     into: str = "near") -> DataFrame:
    """``docs`` with a struct column ``into``: class_id, class_size, kept.

    Texts are linked from a similarity of 0.8 (multisets of five-word shingles); a class is
    everything that links connect, and ``class_id`` the smallest id in it (null ids last).
    One row of each class is kept: the one with that id. Texts without words, null and empty
    ones included, are in no class: their ``class_id`` is their own id and they are kept. Texts
    of one to four words match only equal ones. An empty table gives an empty result. ``docs``
    must be a stored table (see ``numbered``).
    """
    scratch_root(docs.sparkSession)
    number = free_name(docs, "row")
    rows = numbered(docs, number)
    texts = rows.select(F.col(number).alias("row"), F.col(text_col).cast("string").alias("text"))
    sketches = checkpointed(texts.mapInArrow(
        _sketches, "row long, key1 long, key2 long, bands array<long>"))
    alike = checkpointed(sketches.groupBy("key1", "key2")
                         .agg(F.min("row").alias("leader"), F.first("bands").alias("bands")), 20_000)
    shelf = alike.select(F.col("leader").alias("row"), F.explode("bands").alias("band"))
    shared = shelf.groupBy("band").agg(F.min("row").alias("first"), F.count("*").alias("n")) \
        .where("n > 1").drop("n")
    shelf = checkpointed(shelf.join(shared, "band"))
    bags = checkpointed(texts.join(shelf.select("row").distinct(), "row").select("row", "text")
                        .mapInArrow(_bags, "row long, bag binary"), BAGS_PER_TASK)

    tried = shelf.where("row != first").select(F.col("row").alias("a"), F.col("first").alias("b")) \
        .distinct()
    links = checkpointed(_links(tried, bags))
    classes = checkpointed(_gathered(links))
    shelf = (shelf.join(classes, "row", "left")
             .select("band", "row", F.coalesce("class", "row").alias("class")))
    mixed = shelf.groupBy("band").agg(F.min("class").alias("least"), F.max("class").alias("most")) \
        .where("least != most").select("band")
    shelf = checkpointed(shelf.join(mixed, "band"))
    # Few texts are left by now; the steps that follow read only their shingles.
    bags = checkpointed(bags.join(shelf.select("row").distinct(), "row"), BAGS_PER_TASK)
    mass = _shared_mass(bags)
    shelf = checkpointed(shelf.join(mass, "row").where(F.col("shared") >= SIMILARITY * F.col("size")))
    pivots = shelf.groupBy("band").agg(F.max(F.struct("usual", "row", "class")).alias("pivot"))
    spokes = checkpointed(shelf.join(pivots, "band").where("row != pivot.row")
                          .select(F.col("row").alias("a"), F.col("pivot.row").alias("b"), "class",
                                  F.col("pivot.class").alias("class_b")).distinct())
    known = shelf.select("row", "class").distinct()
    near = checkpointed(_links(spokes.where("class != class_b").select("a", "b"), bags))
    merged = _gathered(_named(near, classes))
    now = (known.join(merged.toDF("class", "final"), "class", "left")
           .select("row", F.coalesce("final", "class").alias("class")))
    late = _links(_apart(now, spokes.select("a", "b"), bags), bags)
    merged = connected_components(_joined(_named(links.union(near).union(late), classes)), "g", "row")

    labels = (alike.select("key1", "key2", "leader")
              .join(classes.toDF("leader", "class"), "leader", "left")
              .withColumn("class", F.coalesce("class", "leader"))
              .join(merged.toDF("class", "final"), "class", "left")
              .select("key1", "key2", F.coalesce("final", "class").alias("class")))
    members = sketches.select("row", "key1", "key2").join(labels, ["key1", "key2"]) \
        .select("row", "class")
    ids = rows.select(F.col(number).alias("row"), F.col(id_col).alias("id")).join(members, "row")
    best = F.min(F.struct(F.col("id").isNull(), "id", "row"))
    groups = ids.groupBy("class").agg(F.count("*").alias("size"), best.alias("first")) \
        .where("size > 1")
    found = (members.join(groups, "class")
             .select(F.struct("row", "size", "first").alias(into)))
    return (rows.join(found, F.col(number) == F.col(f"{into}.row"), "left")
            .withColumn(into, F.struct(
                F.when(F.col(into).isNull(), F.col(id_col)).otherwise(F.col(f"{into}.first.id"))
                .alias("class_id"),
                F.coalesce(f"{into}.size", F.lit(1).cast("long")).alias("class_size"),
                (F.col(into).isNull() | (F.col(f"{into}.first.row") == F.col(number)))
                .alias("kept")))
            .drop(number))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every class of near copies."""
    into = free_name(docs, "near")
    return mark_near_copies(docs, id_col, text_col, into).where(f"{into}.kept").drop(into)


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near copies, the class's size and whether it is kept."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return mark_near_copies(docs).select("doc_id", "near.*")
