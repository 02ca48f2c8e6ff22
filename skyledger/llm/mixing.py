"""Mixing sources to target weights, in blocks of a fixed number of words.

The documents of a source form one long stream of words, cut into blocks. The mix is a list of
slots, dealt out in shards of equal size. A pseudorandom permutation of all slots decides which
source fills which slot: the source counts of a shard are multinomial draws, given that all
shards together meet every source's target. Within a source, its n-th slot takes the n-th block
of a pseudorandom permutation of its blocks, and a new permutation when all have been taken. Both
permutations are computed from the index alone, so slots and blocks meet in one join by index.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm import words as wd
from skyledger.llm.tables import corpus_table, free_name, numbered

BLOCK_WORDS = 64
SHARD_SLOTS = 4096
WEIGHTS = (1, 2, 3)
#: A source's words are taken at most this often.
MOST_REPEATS = 3
#: Parts in which a source's running sum of words is computed.
PARTS = 1024


class Share(NamedTuple):
    """What the mix takes from one source."""

    source: str | None
    size: int
    target: float
    blocks: int
    slots: int


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def plan_shares(sizes: list[tuple[str | None, int]], weights: tuple[int, ...] = WEIGHTS,
                block_words: int = BLOCK_WORDS) -> list[Share]:
    """Targets by weight (repeating over the sources in order), limited to 3 times the size."""
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    target = [0.0] * len(sizes)
    left, open_ = float(sum(n for _, n in sizes)), list(range(len(sizes)))
    while open_:
        level = left / sum(weight[i] for i in open_)
        full = [i for i in open_ if level * weight[i] >= MOST_REPEATS * sizes[i][1]]
        for i in full or open_:
            target[i] = float(MOST_REPEATS * sizes[i][1]) if full else level * weight[i]
            left -= target[i]
        open_ = [i for i in open_ if i not in full] if full else []
    blocks = [-(-n // block_words) for _, n in sizes]
    return [Share(source, n, t, b, round(t * b / n) if n else 0)
            for (source, n), t, b in zip(sizes, target, blocks)]


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Places of ``index`` in a pseudorandom permutation of ``range(size)``, one per ``key``.

    Four Feistel rounds permute the next even power of two; places past the end are permuted
    again until they fall inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for step in range(4):
            salt = wd.mix(key[todo].astype(np.uint64) * np.uint64(4) + np.uint64(step))
            left, right = right, left ^ (wd.mix(right ^ salt) & mask[todo])
        out[todo] = left << half[todo] | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def draw_slots(spark: SparkSession, shares: list[Share], seed: int = 0) -> DataFrame:
    """(slot, source number, block) for every slot of the mix."""
    slots = np.array([s.slots for s in shares] or [0])
    blocks = np.array([max(1, s.blocks) for s in shares] or [1])
    ends, total = np.cumsum(slots), int(slots.sum())

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy()
            same = np.full(len(slot), total)
            place = permuted(slot, same, np.full(len(slot), seed))
            source = np.searchsorted(ends, place, "right")
            turn, index = np.divmod(place - ends[source] + slots[source], blocks[source])
            block = permuted(index, blocks[source], (turn + 1) * len(slots) + source + seed)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(source), pa.array(block)],
                                             names=["slot", "number", "block"])

    return spark.range(total).mapInArrow(draw, "slot long, number long, block long")


class Mix(NamedTuple):
    """``places``: row, id, number, size, start of each document in its source's stream."""

    shares: list[Share]
    places: DataFrame
    slots: DataFrame


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", weights: tuple[int, ...] = WEIGHTS,
             block_words: int = BLOCK_WORDS) -> Mix:
    """Targets, the documents' places in the streams and the draws. Null texts have no words.

    A null source is a source of its own, the last one. The order within a stream depends on ids
    (and sizes, for repeated ids) only, so reruns agree. Only one total per source passes through
    the driver. ``docs`` must be a stored table (see ``numbered``) with unique column names.
    """
    spark = docs.sparkSession
    row = free_name(docs, "row")
    sized = numbered(docs, row).select(
        F.col(row).alias("row"), F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size"),
        F.pmod(F.xxhash64(id_col), F.lit(PARTS)).alias("part"))
    totals = sized.groupBy("source", "part").agg(F.sum("size").alias("words")).checkpoint()
    sizes = [tuple(r) for r in totals.groupBy("source").agg(F.sum("words")).collect()]
    sizes.sort(key=lambda s: (s[0] is None, (s[0] or "").encode()))
    shares = plan_shares(sizes, weights, block_words)
    numbers = spark.createDataFrame([(i, s.source) for i, s in enumerate(shares)],
                                    "number long, name string")
    named = F.col("source").eqNullSafe(F.col("name"))
    base = totals.withColumn("base", F.sum("words").over(
        Window.partitionBy("source").orderBy("part")) - F.col("words")).drop("words") \
        .join(F.broadcast(numbers), named) \
        .select("number", "part", "base")
    places = (sized.join(F.broadcast(numbers), named)
              .withColumn("before", F.sum("size").over(
                  Window.partitionBy("number", "part").orderBy(F.xxhash64("id", F.lit(1)), "id",
                                                               "size", "row")) - F.col("size"))
              .join(base, ["number", "part"])
              .select("row", "id", "number", "size", (F.col("base") + F.col("before")).alias("start")))
    return Mix(shares, places, draw_slots(spark, shares))


def taken_words(mix: Mix, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(row, id, number, size, taken): how many words the mix takes of each document."""
    times = mix.slots.groupBy("number", "block").count()
    first, end = F.col("start"), F.col("start") + F.col("size")
    pieces = mix.places.where("size > 0").withColumn("block", F.explode(F.sequence(
        F.floor(first / block_words), F.floor((end - 1) / block_words))))
    words = F.least(end, (F.col("block") + 1) * block_words) \
        - F.greatest(first, F.col("block") * block_words)
    taken = (pieces.withColumn("words", words).join(times, ["number", "block"])
             .groupBy("row").agg(F.sum(F.col("words") * F.col("count")).alias("taken")))
    return mix.places.drop("start").join(taken, "row", "left").fillna(0, ["taken"])


def mixed_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 source_col: str = "source", weights: tuple[int, ...] = WEIGHTS,
                 block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: shard, slot, source, text and the ids of the documents in the text.

    Each row is one block of ``block_words`` words (the last one of a source may be shorter).
    """
    mix = plan_mix(docs, id_col, text_col, source_col, weights, block_words)
    row = free_name(docs, "row")
    texts = numbered(docs, row).select(F.col(row).alias("row"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch.column(3).to_numpy()
            for part in wd.slices(batch.column(0)):
                found = wd.find_words(part)
                data = part.data.tobytes()
                owner, block, order, text = [], [], [], []
                for i, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
                    start = int(starts[part.first + i])
                    cuts = [a, *range(a + block_words - start % block_words, b, block_words), b]
                    for x, y in zip(cuts, cuts[1:]) if b > a else ():
                        owner.append(part.first + i)
                        block.append((start + x - a) // block_words)
                        order.append(start + x - a)
                        text.append(data[found.starts[x]:found.ends[y - 1]].decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).take(pa.array(owner, pa.int64())),
                     batch.column(2).take(pa.array(owner, pa.int64())),
                     pa.array(block, pa.int64()), pa.array(order, pa.int64()),
                     pa.array(text, pa.string())], names=["id", "number", "block", "at", "text"])

    pieces = (texts.join(mix.places.where("size > 0"), "row")
              .select("text", "id", "number", "start")
              .mapInArrow(cut, f"id {kind}, number long, block long, at long, text string"))
    blocks = (pieces.groupBy("number", "block")
              .agg(F.sort_array(F.collect_list(F.struct("at", "id", "text"))).alias("parts"))
              .select("number", "block", F.col("parts.id").alias("doc_ids"),
                      F.array_join("parts.text", " ").alias("text")))
    names = docs.sparkSession.createDataFrame(
        [(i, s.source) for i, s in enumerate(mix.shares)], "number long, source string")
    return (mix.slots.join(blocks, ["number", "block"]).join(F.broadcast(names), "number")
            .select(F.floor(F.col("slot") / SHARD_SLOTS).alias("shard"), "slot", "source",
                    "doc_ids", "text"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into the mix, with its source's size and target."""
    mix = plan_mix(corpus_table(spark, tables_dir, "documents"))
    shares = spark.createDataFrame([(i, s.size, s.target) for i, s in enumerate(mix.shares)],
                                   "number long, source_size long, target double")
    return taken_words(mix).join(F.broadcast(shares), "number") \
        .select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
