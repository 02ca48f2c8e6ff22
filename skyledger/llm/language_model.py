"""How likely texts are, by a hashed maximum-entropy language model learnt from the corpus.

The probability of a word given the words before it has two factors: that of its class, and that of
the word within the class. The most frequent words fill small classes, and both factors are softmax
models. All other words are classed by how they end, which tells languages and word forms apart;
within such a class a word is as likely as its smoothed count says. Features are the word before,
the one before that (skipping one), and the two together, hashed into tables of fixed size.

1. Spark counts all words of the training texts. The counts grow with the corpus and stay in a
   table; only the most frequent words, a fixed number, are sent to all tasks.
2. Every training text updates the model once, in a few rounds. Tasks take gradient steps on their
   share of the texts, and between rounds a shuffle averages what they learnt.
3. Texts are scored in batches. Words that are not among the frequent ones get their counts by a
   join with the table, so no word is left out, and no frequent word makes that join uneven.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import words as wd
from skyledger.llm.tables import corpus_table, free_name, numbered
from skyledger.session import scratch_root

#: Words sent to all tasks with their counts; the first ``CLASSES * MEMBERS`` are predicted one by one.
HEAD, CLASSES, MEMBERS = 1 << 17, 16, 32
#: Classes of the other words, by their last two bytes.
ENDINGS = 16
#: Words told apart as features; others count by their ending.
FEATURE_WORDS = 1024
#: Rows of each table of weights (16 bits at most), and rows averaged together.
ROWS, BLOCK_ROWS = 1 << 14, 1 << 10
#: Rounds of training, words of a gradient step, its size, and about how many words a task learns from.
ROUNDS, STEP_WORDS, RATE, TASK_WORDS = 2, 8192, 0.3, 4_000_000
#: What every count is raised by.
SMOOTH = 0.1
#: Bytes of text handled at once. Longer texts are handled in parts, each with a context of its own.
SLICE_BYTES = 4 << 20

#: The end of a text counts as a word; no other word can hold a line break.
END = "\n"
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class Tokens(NamedTuple):
    """Words of some texts in order, ends of texts included; ``text`` is the row they belong to."""

    text: np.ndarray
    words: pa.Array


def _parts(column: pa.Array) -> Iterator[tuple[wd.Texts, bool]]:
    """Slices of texts, and whether their last text ends there. Long texts are split at a space."""
    for part in wd.slices(column, SLICE_BYTES):
        start, size = 0, len(part.data)
        while size - start > 2 * SLICE_BYTES:
            spaces = np.flatnonzero(_SPACE[part.data[start + SLICE_BYTES:start + 2 * SLICE_BYTES]])
            if not len(spaces):
                break
            stop = start + SLICE_BYTES + int(spaces[0])
            yield wd.Texts(part.first, part.data[start:stop], np.array([0, stop - start])), False
            start = stop
        yield (part if start == 0 else wd.Texts(part.first, part.data[start:], np.array([0, size - start]))), True


def _tokens(column: pa.Array) -> Iterator[Tokens]:
    for part, ends in _parts(column):
        data = _LOWER[part.data]
        words = wd.find_words(part, _SPACE)
        counts = np.diff(words.bounds)
        # Each text is followed by its end: a word of one byte, put in where the text stops.
        stops = words.bounds[1:] if ends else words.bounds[1:0]
        lengths = np.insert(words.ends - words.starts, stops, 1)
        offsets = np.append(0, np.cumsum(lengths))
        bytes_ = np.empty(offsets[-1], np.uint8)
        added = np.zeros(len(bytes_), bool)
        added[offsets[stops + np.arange(len(stops))]] = True
        bytes_[added] = ord(END)
        bytes_[~added] = data[~_SPACE[data]]
        text = np.repeat(np.arange(len(counts)), counts + ends) + part.first
        yield Tokens(text, pa.Array.from_buffers(pa.string(), len(lengths), [
            None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(bytes_)]))


def _endings(words: pa.Array) -> np.ndarray:
    """A hash of 10 bits of the last two bytes of each word."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)
    last = data[offsets[1:] - 1].astype(np.uint64) << np.uint64(8)
    last += np.where(np.diff(offsets) > 1, data[np.maximum(offsets[1:] - 2, 0)], 0).astype(np.uint64)
    return (wd.mix(last + np.uint64(1)) >> np.uint64(54)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text) to (word, ending, n) for every slice."""
    for batch in batches:
        for tokens in _tokens(batch.column(0)):
            counts = tokens.words.value_counts()
            words = counts.field("values")
            if len(words):
                yield pa.RecordBatch.from_arrays(
                    [words, pa.array((_endings(words) % ENDINGS).astype(np.int32)), counts.field("counts")],
                    names=["word", "ending", "n"])


class Vocabulary(NamedTuple):
    """The frequent words, and what the counts say of every class.

    ``classes`` and ``members`` are log shares of the classes and of the words in the first ones;
    ``rest`` is the log of the smoothed number of words in each class by ending."""

    words: pa.Array
    counts: np.ndarray
    classes: np.ndarray
    members: np.ndarray
    rest: np.ndarray
    total: int
    distinct: int


def vocabulary(counts: DataFrame) -> Vocabulary:
    """(word, ending, n) of all training texts to what every task needs of it."""
    endings = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()
    head = counts.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(HEAD - 1).toArrow()
    ends = counts.where(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    words = pa.concat_arrays([pa.array([END]), *head["word"].cast(pa.string()).chunks])
    n = np.append(ends, np.asarray(head["n"])).astype(np.int64)
    slots = CLASSES * MEMBERS
    single = np.zeros(slots)
    single[:min(slots, len(n))] = n[:slots]
    mass, kinds = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for row in endings:
        mass[row["ending"]], kinds[row["ending"]] = row["n"], row["kinds"]
    own = np.append(_endings(words[:1])[0] % ENDINGS, np.asarray(head["ending"]))[:slots]
    known = n[:slots] > 0
    mass -= np.bincount(own, n[:slots], ENDINGS)
    kinds -= np.bincount(own[known], minlength=ENDINGS)
    rest = mass + SMOOTH * (kinds + 1)
    single = single.reshape(CLASSES, MEMBERS)
    classes = np.append(single.sum(1), rest)
    with np.errstate(divide="ignore", invalid="ignore"):
        members = np.where(single > 0, np.log(single / single.sum(1, keepdims=True)), -1e9)
        classes = np.where(classes > 0, np.log(classes / classes.sum()), -1e9)
    return Vocabulary(words, n, classes.astype(np.float32), members.astype(np.float32), np.log(rest),
                      int(sum(r["n"] for r in endings)), int(sum(r["kinds"] for r in endings)))


class Softmax:
    """One factor of the model: hashed features in rows, outcomes in columns."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights.copy()
        self.squares = np.zeros(len(weights), np.float32)
        self.seen = np.zeros(len(weights), np.float32)

    def log_share(self, rows: np.ndarray, bias: np.ndarray, outcome: np.ndarray, learn: bool) -> np.ndarray:
        """Log probability of each outcome; ``rows`` has a line per feature. Learns after predicting."""
        share = self.weights.take(rows[0], axis=0)
        for feature in rows[1:]:
            share += self.weights.take(feature, axis=0)
        share += bias
        share -= share.max(axis=1, keepdims=True)
        own = np.arange(len(outcome)), outcome
        found = share[own].astype(np.float64)
        np.exp(share, out=share)
        sums = share.sum(axis=1, keepdims=True)
        found -= np.log(sums[:, 0])
        if learn and len(outcome):
            share /= sums
            share[own] -= 1
            every = rows.reshape(-1)
            order = np.argsort(every, kind="stable")
            at = np.flatnonzero(np.append(True, np.diff(every[order]) != 0))
            slope = np.add.reduceat(share.take(order % len(outcome), axis=0), at, axis=0)
            used = every[order[at]]
            self.seen[used] += np.diff(np.append(at, len(every)))
            self.squares[used] += np.mean(slope * slope, axis=1)
            self.weights[used] -= RATE * slope / np.sqrt(self.squares[used] + 1e-6)[:, None]
        return found


class Scored(NamedTuple):
    """Per word: its place among the frequent ones (or -1), and the log probability from its context.

    For words that are not predicted one by one, ``log_share`` lacks the log of the smoothed count."""

    place: np.ndarray
    log_share: np.ndarray


def _read(tokens: Tokens, words: Vocabulary, factors: tuple[Softmax, Softmax], learn: bool) -> Scored:
    """Runs the model over all words of a slice, in steps."""
    place = np.asarray(pc.fill_null(pc.index_in(tokens.words, words.words), -1)).astype(np.int64)
    ending = _endings(tokens.words)
    single = (place >= 0) & (place < CLASSES * MEMBERS)
    group = np.where(single, place // MEMBERS, CLASSES + ending % ENDINGS)
    code = np.where((place >= 0) & (place < FEATURE_WORDS - 1), place + 1, FEATURE_WORDS + ending)
    before = []
    for back in (1, 2):
        found = np.zeros(len(code), np.int64)
        found[back:] = np.where(tokens.text[back:] == tokens.text[:-back], code[:-back], 0)
        before.append(found)
    codes = 2 * FEATURE_WORDS
    both = wd.mix((before[0] * codes + before[1]).astype(np.uint64)) % np.uint64(ROWS - 2 * codes)
    rows = np.stack([before[0], codes + before[1], 2 * codes + both.astype(np.int64)])
    out = np.empty(len(code))
    for start in range(0, len(code), STEP_WORDS):
        step = slice(start, start + STEP_WORDS)
        out[step] = factors[0].log_share(rows[:, step].astype(np.uint16), words.classes, group[step], learn)
        one = start + np.flatnonzero(single[step])
        within = wd.mix((rows[:, one] * CLASSES + group[one]).astype(np.uint64)) % np.uint64(ROWS)
        out[one] += factors[1].log_share(within.astype(np.uint16), words.members[group[one]],
                                         place[one] % MEMBERS, learn)
    out[~single] -= words.rest[group[~single] - CLASSES]
    return Scored(place, out)


def _learnt(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """(text) to the weights that a task ends with, in blocks of rows, times how often each was used."""
    words, weights = shared.value
    factors = tuple(Softmax(w) for w in weights)
    for batch in batches:
        for tokens in _tokens(batch.column(0)):
            _read(tokens, words, factors, learn=True)
    for number, factor in enumerate(factors):
        for start in range(0, ROWS, BLOCK_ROWS):
            seen = factor.seen[start:start + BLOCK_ROWS]
            if seen.any():
                total = factor.weights[start:start + BLOCK_ROWS] * seen[:, None]
                yield _block(number * ROWS + start, seen, total)


def _block(start: int, seen: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([start], pa.int32()), pa.array([seen.tobytes()]),
                                       pa.array([total.tobytes()])], names=["start", "seen", "total"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up blocks of the same rows as they come in; a task holds one copy of each."""
    sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for start, *values in zip(*batch.columns):
            seen, total = (np.frombuffer(v.as_buffer(), np.float32).astype(np.float64) for v in values)
            old = sums.get(start.as_py(), (0, 0))
            sums[start.as_py()] = (old[0] + seen, old[1] + total)
    for start, (seen, total) in sums.items():
        yield _block(start, seen.astype(np.float32), total.astype(np.float32))


def _train(texts: DataFrame, words: Vocabulary) -> list[np.ndarray]:
    """The weights of both factors after ``ROUNDS`` rounds; each text takes part in one."""
    spark = texts.sparkSession
    weights = [np.zeros((ROWS, CLASSES + ENDINGS), np.float32), np.zeros((ROWS, MEMBERS), np.float32)]
    blocks = "start int, seen binary, total binary"
    tasks = max(1, words.total // TASK_WORDS)
    for turn in range(ROUNDS):
        shared = spark.sparkContext.broadcast((words, weights))
        mine = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        learnt = (mine.coalesce(tasks).mapInArrow(partial(_learnt, shared=shared), blocks)
                  .repartition("start").mapInArrow(_summed, blocks))
        for block in learnt.toLocalIterator():
            factor, start = divmod(block["start"], ROWS)
            seen = np.frombuffer(block["seen"], np.float32)
            total = np.frombuffer(block["total"], np.float32).reshape(len(seen), -1)
            rows = start + np.flatnonzero(seen)
            weights[factor][rows] = total[seen > 0] / seen[seen > 0, None]
        shared.unpersist()
    return weights


def _scores(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """(row, text) to sums over its words: tokens, known, base, score, and the words still to count."""
    words, weights = shared.value
    factors = tuple(Softmax(w) for w in weights)
    logs = np.log(words.counts + SMOOTH)
    for batch in batches:
        for tokens in _tokens(batch.column(1)):
            if not len(tokens.text):
                continue
            found = _read(tokens, words, factors, learn=False)
            first = tokens.text[0]
            text, n = tokens.text - first, int(tokens.text[-1] - first) + 1
            head = found.place >= 0
            count = np.where(head, logs[found.place], 0)
            single = head & (found.place < CLASSES * MEMBERS)
            add = lambda values: pa.array(np.bincount(text, values, n))
            left = np.bincount(text[~head], minlength=n)
            rare = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(left)), pa.int32()),
                                            tokens.words.filter(pa.array(~head)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, n), pa.array(np.bincount(text, minlength=n)),
                 pa.array(np.bincount(text[head], words.counts[found.place[head]] > 0, n).astype(np.int64)),
                 add(count), add(found.log_share + np.where(single, 0, count)), rare],
                names=["row", "n_tokens", "n_known", "base", "score", "rare"])


def score_texts(docs: DataFrame, learn: Column, text_col: str = "text", into: str = "likelihood") -> DataFrame:
    """``docs`` with a struct column ``into``: n_tokens, n_known, train_tokens, base_score, score.

    Both scores are log10 probabilities of the whole text, its end included: ``score`` by the model,
    ``base_score`` by smoothed word counts alone. Divide by ``n_tokens`` to compare texts. They are
    learnt from the rows for which ``learn`` is true, repeated ones as often as they occur;
    ``n_known`` counts the words seen there. Words are what white space separates, in lower case (A
    to Z only). Null and empty texts consist of their end. With nothing to learn from, all words are
    unknown; an empty table gives an empty result. A column that is named ``into`` already is an
    error. ``docs`` must be a stored table (see ``numbered``).
    """
    if free_name(docs, into) != into:
        raise ValueError(f"there is a column {into} already")
    spark = docs.sparkSession
    scratch_root(spark)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    training = docs.where(learn).select(text)
    counts = (training.mapInArrow(_counted, "word string, ending int, n long")
              .groupBy("word", "ending").agg(F.sum("n").alias("n")).checkpoint())
    words = vocabulary(counts)
    shared = spark.sparkContext.broadcast((words, _train(training, words)))

    row = free_name(docs, "row")
    rows = numbered(docs, row)
    scored = rows.select(F.col(row).alias("row"), text).mapInArrow(
        partial(_scores, shared=shared),
        "row long, n_tokens long, n_known long, base double, score double, rare array<string>").checkpoint()
    smooth = F.log(F.coalesce("n", F.lit(0)) + F.lit(SMOOTH))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
            .select("row", F.lit(0).cast("long").alias("n_tokens"), F.col("n").isNotNull().cast("long").alias("n_known"),
                    smooth.alias("base"), smooth.alias("score")))
    sums = scored.drop("rare").unionByName(rare).groupBy("row").agg(
        *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")])
    every = float(np.log(words.total + SMOOTH * (words.distinct + 1)))
    ten = F.lit(float(np.log(10)))
    result = sums.select(F.struct(
        "row", "n_tokens", "n_known", F.lit(words.total).cast("long").alias("train_tokens"),
        ((F.col("base") - F.col("n_tokens") * F.lit(every)) / ten).alias("base_score"),
        (F.col("score") / ten).alias("score")).alias(into))
    return (rows.join(result, F.col(row) == F.col(f"{into}.row"))
            .withColumn(into, F.col(into).dropFields("row")).drop(row))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is; a tenth of them, chosen by their id, is not learnt from."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "likelihood.*")
