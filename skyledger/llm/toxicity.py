"""Toxic documents by a small convolutional text classifier, trained in numpy.

Every word is the sum of two hashed embeddings, one of the whole word and one of its first
letters, so that unseen inflections still resemble their stem. Filters one, two and three words
wide slide over the whole text; the strongest response of each filter feeds a logistic output.
Since only the strongest responses receive gradients, an epoch costs little more than scoring.

Languages differ in how high clean texts score. The classifier guesses the language from common
function words in the text and shifts the score, so that 0.5 is the best cut in every language.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import words as wd
from skyledger.llm.tables import corpus_table, free_name

WORD_SLOTS, STEM_SLOTS, STEM_BYTES = 1 << 16, 1 << 15, 5
DIMENSIONS, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
#: Padding after each text, so that every text has at least one window of each width.
PAD = max(WIDTHS)
#: Most labelled documents of each class that a model is fitted on.
SAMPLE_PER_CLASS = 4000
#: Function words that tell languages apart: English, German, French, Spanish.
FUNCTION_WORDS = (
    ("the", "and", "of", "to", "is", "that", "with", "was"),
    ("der", "die", "und", "das", "ist", "nicht", "ein", "von"),
    ("le", "les", "et", "des", "est", "pour", "une", "dans"),
    ("el", "los", "y", "por", "con", "lo", "del", "una"),
)


class Model(NamedTuple):
    word_vectors: np.ndarray  # (WORD_SLOTS, DIMENSIONS)
    stem_vectors: np.ndarray  # (STEM_SLOTS, DIMENSIONS)
    filters: tuple[np.ndarray, ...]  # per width: (width, DIMENSIONS, FILTERS)
    offsets: np.ndarray  # per filter of all widths
    output: np.ndarray
    bias: np.ndarray
    cuts: np.ndarray  # per language, unknown last: the logit that counts as 0.5


class Features(NamedTuple):
    words: np.ndarray
    stems: np.ndarray
    bounds: np.ndarray  # of each text, padding included
    language: np.ndarray


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _slot(hashes: np.ndarray, slots: int) -> np.ndarray:
    """Slot 0 is kept for padding."""
    return (hashes % np.uint64(slots - 1)).astype(np.int64) + 1


def _function_word_slots() -> np.ndarray:
    """The language of each word slot, or one past the last language."""
    slots = np.full(WORD_SLOTS, len(FUNCTION_WORDS))
    for language, words in enumerate(FUNCTION_WORDS):
        texts = next(wd.slices(pa.array([" ".join(words)])))
        slots[_slot(wd.word_hashes(texts, wd.find_words(texts)), WORD_SLOTS)] = language
    return slots


_LANGUAGE_OF = _function_word_slots()


def features(texts: wd.Texts) -> Features:
    texts = texts._replace(data=_LOWER[texts.data])
    found = wd.find_words(texts, wd.NOT_WORD)
    sums = wd.running_hash(texts.data)
    word = _slot(wd.span_hash(sums, found.starts, found.ends), WORD_SLOTS)
    stem = wd.span_hash(sums, found.starts, np.minimum(found.starts + STEM_BYTES, found.ends))
    n, kinds = len(texts.offsets) - 1, len(FUNCTION_WORDS)
    owner = np.repeat(np.arange(n), np.diff(found.bounds))
    votes = np.bincount(owner * (kinds + 1) + _LANGUAGE_OF[word], minlength=n * (kinds + 1))
    votes = votes.reshape(n, kinds + 1)[:, :kinds]
    language = np.where(votes.any(axis=1), votes.argmax(axis=1), kinds)
    place = np.arange(len(word)) + PAD * owner
    bounds = found.bounds + PAD * np.arange(n + 1)
    words, stems = np.zeros(bounds[-1], np.int32), np.zeros(bounds[-1], np.int32)
    words[place], stems[place] = word, _slot(stem, STEM_SLOTS)
    return Features(words, stems, bounds, language)


def _responses(model: Model, seen: Features) -> tuple[np.ndarray, np.ndarray]:
    """Embedded words, and all filters' responses at each position (0 where text has ended)."""
    x = model.word_vectors[seen.words] + model.stem_vectors[seen.stems]
    out = np.zeros((len(x), len(WIDTHS) * FILTERS), np.float32)
    for i, (width, weights) in enumerate(zip(WIDTHS, model.filters)):
        block = out[:, i * FILTERS:(i + 1) * FILTERS]
        for k in range(width):
            block[:len(x) - k] += x[k:] @ weights[k]
    out += model.offsets
    np.maximum(out, 0, out=out)
    for k in range(1, PAD):
        out[seen.bounds[1:] - k] = 0
    return x, out


def logits(model: Model, seen: Features) -> np.ndarray:
    pooled = np.maximum.reduceat(_responses(model, seen)[1], seen.bounds[:-1], axis=0)
    return pooled @ model.output + model.bias[0]


def _subset(seen: Features, texts: np.ndarray) -> Features:
    parts = [np.arange(seen.bounds[t], seen.bounds[t + 1]) for t in texts]
    at = np.concatenate(parts)
    return Features(seen.words[at], seen.stems[at],
                    np.concatenate([[0], np.cumsum([len(p) for p in parts])]), seen.language[texts])


def _log_odds(slots: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, size: int) -> np.ndarray:
    """How much more often a slot's words stand in toxic texts; near 0 for rare words.

    Texts that are neither toxic (1) nor clean (0) are passed over.
    """
    n = np.zeros((2, size))
    for text, (start, end) in enumerate(zip(bounds, bounds[1:])):
        if toxic[text] >= 0:
            n[toxic[text], np.unique(slots[start:end])] += 1
    share = (n + 0.5) / (np.array([[np.sum(toxic == 0)], [np.sum(toxic == 1)]]) + 1)
    odds = np.log(share[1] / share[0]) * n.sum(axis=0) / (n.sum(axis=0) + 5)
    odds[0] = 0
    return odds.astype(np.float32)


def train(texts: pa.Array, toxic: np.ndarray, epochs: int = 4, batch: int = 64,
          seed: int = 7) -> Model:
    """A model fitted on the texts; every fifth one only serves to calibrate the cuts.

    With fewer than ten toxic texts among those, all texts calibrate the cuts.
    """
    rng = np.random.default_rng(seed)
    small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    model = Model(small(WORD_SLOTS, DIMENSIONS), small(STEM_SLOTS, DIMENSIONS),
                  tuple(small(w, DIMENSIONS, FILTERS) for w in WIDTHS),
                  np.zeros(len(WIDTHS) * FILTERS, np.float32), small(len(WIDTHS) * FILTERS),
                  np.zeros(1, np.float32), np.zeros(len(FUNCTION_WORDS) + 1, np.float32))
    if not len(texts) or len(set(toxic.tolist())) < 2:
        model.output[:] = 0
        model.bias[0] = 9 if len(texts) and toxic[0] else -9
        return model
    parts = [features(t) for t in wd.slices(texts)]
    sizes = np.concatenate([np.diff(p.bounds) for p in parts])
    seen = Features(np.concatenate([p.words for p in parts]), np.concatenate([p.stems for p in parts]),
                    np.concatenate([[0], np.cumsum(sizes)]), np.concatenate([p.language for p in parts]))
    held = np.arange(len(texts)) % 5 == 4
    fit = np.flatnonzero(~held)
    seen_labels = np.where(held, -1, toxic)
    model.word_vectors[:, 0] = _log_odds(seen.words, seen.bounds, seen_labels, WORD_SLOTS) / 2
    model.stem_vectors[:, 0] = _log_odds(seen.stems, seen.bounds, seen_labels, STEM_SLOTS) / 2
    model.word_vectors[0], model.stem_vectors[0] = 0, 0
    for weights in model.filters:  # one filter of each width starts as the mean of these odds
        weights[:, :, 0], weights[:, 0, 0] = 0, 1 / len(weights)
    model.output[::FILTERS] = 1
    parameters = [*model[:2], *model.filters, *model[3:6]]
    squares = [np.full(p.shape, 1e-2, np.float32) for p in parameters]
    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(fit), max(1, len(fit) // batch)):
            _step(model, _subset(seen, chosen), toxic[chosen], parameters, squares)
    if toxic[held].sum() < 10:
        held[:] = True
    value = np.concatenate([logits(model, _subset(seen, c)) for c in
                            np.array_split(np.flatnonzero(held), -(-held.sum() // batch))])
    for language in range(len(model.cuts)):
        mine = seen.language[held] == language
        model.cuts[language] = _best_cut(value, toxic[held], mine)
    return model


def _step(model: Model, seen: Features, toxic: np.ndarray, parameters: list, squares: list,
          rate: float = 0.03) -> None:
    """One AdaGrad step on a few texts."""
    x, out = _responses(model, seen)
    top = np.stack([a + out[a:b].argmax(axis=0) for a, b in zip(seen.bounds, seen.bounds[1:])])
    pooled = np.take_along_axis(out, top, axis=0)
    error = 1 / (1 + np.exp(-(pooled @ model.output + model.bias[0]))) - toxic
    error = (error / len(error)).astype(np.float32)
    back = error[:, None] * model.output * (pooled > 0)
    gradients = [np.zeros_like(w) for w in model.filters]
    places, pushes = [], []
    for i, weights in enumerate(model.filters):
        part = slice(i * FILTERS, (i + 1) * FILTERS)
        for k in range(len(weights)):
            at = top[:, part] + k
            gradients[i][k] = np.einsum("nf,nfd->df", back[:, part], x[at])
            places.append(at.ravel())
            pushes.append((back[:, part, None] * weights[k].T).reshape(-1, DIMENSIONS))
    place, push = np.concatenate(places), np.concatenate(pushes)
    for slots, table, square in ((seen.words, parameters[0], squares[0]),
                                 (seen.stems, parameters[1], squares[1])):
        rows, inverse = np.unique(slots[place], return_inverse=True)
        step = np.zeros((len(rows), DIMENSIONS), np.float32)
        np.add.at(step, inverse, push)
        step[rows == 0] = 0
        square[rows] += step**2
        table[rows] -= rate * step / np.sqrt(square[rows])
    dense = [*gradients, back.sum(axis=0), error @ pooled, np.array([error.sum()])]
    for value, square, step in zip(parameters[2:], squares[2:], dense):
        square += step**2
        value -= rate * step / np.sqrt(square)


def _best_cut(value: np.ndarray, toxic: np.ndarray, mine: np.ndarray) -> float:
    """The logit with the fewest errors among a language's texts, in the middle of its gap.

    Languages with fewer than 10 texts of either class use all texts.
    """
    if min(np.sum(toxic[mine] == 1), np.sum(toxic[mine] == 0)) < 10:
        mine = np.ones(len(value), bool)
    order = np.argsort(value[mine])
    v, t = value[mine][order], toxic[mine][order]
    errors = np.concatenate([[0], np.cumsum(t == 1)]) + np.concatenate(
        [np.cumsum((t == 0)[::-1])[::-1], [0]])
    best = np.flatnonzero(errors == errors.min())
    edges = np.concatenate([[v[0] - 1], (v[1:] + v[:-1]) / 2, [v[-1] + 1]])
    return float(edges[best[len(best) // 2]])


def toxicity(model: Model, text: Column) -> Column:
    """The score of each whole text, 0 to 1; from 0.5 a text counts as toxic."""
    @F.arrow_udf("double")
    def scores(column: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for part in wd.slices(column):
            seen = features(part)
            found.append(logits(model, seen) - model.cuts[seen.language])
        return pa.array(1 / (1 + np.exp(-np.concatenate(found).astype(np.float64))))

    return scores(text.cast("string"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic",
                 per_class: int = SAMPLE_PER_CLASS) -> Model:
    """A model fitted on at most about ``per_class`` labelled documents of each class.

    Only labels whose id is not held out (see ``held_out``) are used. Null labels and ids are
    passed over. Without labels of both classes, every text gets the score of the class there is
    (clean, if there is none).
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & ~held_out(F.col(id_col))) \
        .select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic"))
    counts = dict(usable.groupBy("toxic").count().collect())
    share = F.lit(0.0)
    for label, n in counts.items():
        share = F.when(F.col("toxic") == label, min(1.0, per_class / n)).otherwise(share)
    chance = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    sample = F.broadcast(usable.where(chance < share))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .join(sample, "id").select("id", "toxic", F.coalesce("text", F.lit("")).alias("text"))
            .toArrow().sort_by([("id", "ascending"), ("toxic", "ascending"), ("text", "ascending")]))
    return train(pa.concat_arrays(rows["text"].chunks or [pa.array([], pa.string())]),
                 rows["toxic"].to_numpy().astype(np.int64))


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids (null among them), never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text is toxic; null and empty texts are scored too."""
    score = free_name(docs, "toxicity")
    return docs.withColumn(score, toxicity(model, F.col(text_col))).where(f"{score} < 0.5") \
        .drop(score)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the held-out ones' labels."""
    docs = corpus_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, corpus_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       toxicity(model, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
