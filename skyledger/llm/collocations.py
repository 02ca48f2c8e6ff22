"""Phrases whose words keep company: frequent runs of words, scored by how much they attract.

Only a small share of all runs of words is frequent, so their text is not shuffled to find out.

1. A prefix polynomial over the bytes of a slice of text gives every run of up to three words a
   fingerprint. Each slice counts its own, and one shuffle adds the counts up. Fingerprints are cut
   to 48 bits there, since they only say which runs are worth a look.
2. Fingerprints that reach the least count go into a bit filter of bounded size. A second scan
   writes out the text of the runs that pass it, and these are counted by their text. Runs that
   share a fingerprint, or pass the filter by chance, thus part again: the counts are exact.

Fingerprints depend on the language, so a phrase of two languages is counted for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm import words as wd
from skyledger.llm.tables import corpus_table
from skyledger.session import scratch_root

#: Words of the longest phrase, its least number of occurrences, and phrases listed per language.
LONGEST, LEAST, LISTED = 3, 10, 2000
#: A phrase goes if a longer one that contains it has this percentage of its occurrences.
CONTAINED = 50
#: Language of texts without one.
UNKNOWN = "und"

#: Bytes of text whose runs are counted together (tables of powers have 2**22 entries), and the most
#: bits of the filter (32 MB).
SLICE_BYTES, MOST_BITS = 4_000_000, 1 << 28
#: Bits in one piece of a bit map, and of a fingerprint in the shuffle.
PIECE_BITS, KEY_BITS = 1 << 15, 48

_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_SEPARATOR = _BREAK | np.isin(np.arange(256), [0x20, 0x09])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Runs(NamedTuple):
    """Runs of words: fingerprint, first and last byte in ``data``, size in words, and text."""

    data: np.ndarray
    key: np.ndarray
    start: np.ndarray
    end: np.ndarray
    size: np.ndarray
    text: np.ndarray
    words: np.ndarray


def word_runs(part: wd.Texts, seeds: np.ndarray, longest: int) -> Runs:
    """All runs of up to ``longest`` words within a piece of text; ``words`` counts those of each text.

    ``data`` holds the words in lower case (A to Z), with one blank between those of a piece.
    """
    words = wd.find_words(part, _SEPARATOR)
    separator = _SEPARATOR[part.data]
    follows = np.flatnonzero(words.ends < len(part.data))
    follows = follows[separator[words.ends[follows]]]
    keep = ~separator
    keep[words.ends[follows]] = True
    data = np.where(separator, np.uint8(32), _LOWER[part.data])[keep]
    length = words.ends - words.starts
    room = length.copy()
    room[follows] += 1
    starts = (np.cumsum(room) - room).astype(np.int32)
    ends = starts + length.astype(np.int32)
    counts = np.diff(words.bounds)
    text = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    piece = np.searchsorted(np.flatnonzero(_BREAK[part.data]), words.starts) + text
    sums = wd.running_hash(data)
    found = []
    for size in range(1, longest + 1):
        first = np.flatnonzero(piece[:len(piece) - size + 1] == piece[size - 1:])
        found.append((starts[first], ends[first + size - 1], np.full(len(first), size, np.int32), text[first]))
    start, end, size, text = (np.concatenate(column) for column in zip(*found))
    return Runs(data, wd.mix(wd.span_hash(sums, start, end) ^ seeds[text]), start, end, size, text, counts)


def _sliced(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[Runs, np.ndarray, pa.Array]]:
    """Batches of (language, text) as runs, with the language number of each text and the names."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        numbers = np.asarray(langs.indices)
        seeds = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little")
                          for name in langs.dictionary.to_pylist()], np.uint64)
        for part in wd.slices(batch.column(1), SLICE_BYTES):
            mine = numbers[part.first:part.first + len(part.offsets) - 1]
            yield word_runs(part, seeds[mine], longest), mine, langs.dictionary


def _fingerprints(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    """(language, text) to (key, n): how often a slice has each fingerprint."""
    for runs, _, _ in _sliced(batches, longest):
        keys = np.sort(runs.key >> np.uint64(64 - KEY_BITS))
        at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[at].view(np.int64)), pa.array(np.diff(np.append(at, len(keys))))], names=["key", "n"])


def _spots(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each 64-bit fingerprint in a filter of ``bits`` bits (a power of two)."""
    return keys >> np.uint64(64 - KEY_BITS) & np.uint64(bits - 1), keys >> np.uint64(65 - bits.bit_length())


def _phrases(batches: Iterator[pa.RecordBatch], longest: int, bitmap: Broadcast) -> Iterator[pa.RecordBatch]:
    """(language, text) to (lang, size, phrase, n) for runs that pass the filter.

    Size 0 stands for the number of words of a language."""
    bits = len(bitmap.value) * 8
    for runs, lang, names in _sliced(batches, longest):
        passes = np.ones(len(runs.key), bool)
        for spot in _spots(runs.key, bits):
            passes &= bitmap.value[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8) & 1 == 1
        mine = np.flatnonzero(passes)
        mine = mine[np.argsort(runs.key[mine])]
        keys = runs.key[mine]
        at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        # Within a slice, runs with one fingerprint part by length and by their bytes.
        one, counts = mine[at], np.diff(np.append(at, len(keys)))
        leader = np.repeat(one, counts)
        other = mine[~_same_bytes(runs, mine, leader)]
        if len(other):
            counts -= np.add.reduceat(np.isin(mine, other), at)
            one, counts = np.append(one, other), np.append(counts, np.ones(len(other), int))
        yield _named(names, lang[runs.text[one]], runs.size[one], _cut_out(runs, one), counts)
        totals = np.bincount(lang, runs.words, len(names)).astype(np.int64)
        yield _named(names, np.arange(len(names)), np.zeros(len(names), np.int32),
                     pa.array([""] * len(names)), totals)


def _named(names: pa.Array, lang: np.ndarray, size: np.ndarray, phrase: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([names.take(pa.array(lang)), pa.array(size), phrase, pa.array(n)],
                                      names=["lang", "size", "phrase", "n"])


def _same_bytes(runs: Runs, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the runs ``a`` have the same bytes and language as the runs ``b``."""
    length = runs.end[a] - runs.start[a]
    same = length == runs.end[b] - runs.start[b]
    open_runs = np.flatnonzero(same & (a != b))
    step = 0
    while len(open_runs):
        x, y = runs.start[a[open_runs]] + step, runs.start[b[open_runs]] + step
        equal = runs.data[x] == runs.data[y]
        same[open_runs[~equal]] = False
        step += 1
        open_runs = open_runs[equal & (length[open_runs] > step)]
    return same


def _cut_out(runs: Runs, which: np.ndarray) -> pa.Array:
    """The text of some runs as an Arrow column."""
    length = runs.end[which] - runs.start[which]
    offsets = np.append(0, np.cumsum(length, dtype=np.int64))
    at = np.arange(offsets[-1]) + np.repeat(runs.start[which] - offsets[:-1], length)
    return pa.Array.from_buffers(pa.string(), len(which), [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(runs.data[at])])


def _filter(keys: DataFrame) -> np.ndarray:
    """A bit filter of the fingerprints in ``key``: about 8 bits each, ``MOST_BITS`` in all at most.

    With more fingerprints than it has room for, it lets more runs pass, never fewer."""
    bits = min(MOST_BITS, max(PIECE_BITS, 1 << (8 * keys.count()).bit_length()))
    low = F.col("key").bitwiseAND(F.lit(bits - 1))
    high = F.shiftrightunsigned("key", KEY_BITS + 1 - bits.bit_length())
    spot = F.col("spot") + 1
    pieces = (keys.select(F.explode(F.array(low, high)).alias("spot"))
              .groupBy(F.bitmap_bucket_number(spot).alias("piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits")))
    bitmap = np.zeros(bits // 8, np.uint8)
    for piece in pieces.toLocalIterator():
        start = (piece["piece"] - 1) * PIECE_BITS // 8
        bitmap[start:start + PIECE_BITS // 8] = np.frombuffer(piece["bits"], np.uint8)
    return bitmap


def phrase_counts(texts: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """(lang, text) to (lang, size, phrase, n) for runs of up to ``longest`` words that occur
    ``least`` times or more in their language. The row of size 0 has the number of all words."""
    spark = texts.sparkSession
    scratch_root(spark)
    # Slices have counted already, so rows are dealt by fingerprint before Spark adds them up.
    keys = (texts.mapInArrow(partial(_fingerprints, longest=longest), "key long, n long")
            .repartition("key").groupBy("key").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least).select("key").checkpoint())
    bitmap = spark.sparkContext.broadcast(_filter(keys))
    return (texts.mapInArrow(partial(_phrases, longest=longest, bitmap=bitmap),
                             "lang string, size int, phrase string, n long")
            .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("size") == 0)).checkpoint())


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST,
                 least: int = LEAST, listed: int = LISTED) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Words are what blanks and tabs separate, in lower case (A to Z only); no phrase goes across
    ``. , ; : ! ?`` or a line break. A phrase of ``a`` occurrences is cut in two where the parts,
    which occur ``l`` and ``r`` times, attract each other least: ``score`` is a * a / (l * r) in
    millionths, rounded down. Phrases that mostly occur within a longer one are left out. ``n`` is
    the number of words of the language. Ties go by ``a``, then by phrase. Repeated rows count as
    often as they occur, null texts as empty, and a null language is ``und``. An empty table, or
    one without frequent phrases, gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        F.col(text_col).cast("string").alias("text"))
    counts = phrase_counts(texts, longest, least)
    words = F.split("phrase", " ")
    run = lambda first, size: F.array_join(F.slice(words, first, size), " ")
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda first: run(first, size))))
    longer = (phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    own = (phrases.join(longer, ["lang", "phrase"], "left")
           .where(F.col("within").isNull() | (100 * F.col("within") < CONTAINED * F.col("a"))).drop("within"))

    cuts = F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        k.alias("k"), run(F.lit(1), k).alias("left"), run(k + 1, F.col("size") - k).alias("right")))
    part = lambda side, n: counts.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    # Products of counts pass 64 bits, so they are taken in decimals of 38 digits.
    wide = lambda name: F.col(name).cast("decimal(15,0)")
    scored = (own.select("lang", "phrase", "a", F.inline(cuts))
              .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
              .withColumn("aa", wide("a") * wide("a") * F.lit(1000000)).withColumn("lr", wide("l") * wide("r"))
              .groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(F.expr("aa div lr").alias("score"), "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = counts.where("size = 0").select("lang", "n")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
                    F.col("cut.score").alias("score")))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of two and three words for every language of the documents."""
    return collocations(corpus_table(spark, tables_dir, "documents").select("lang", "text"))
