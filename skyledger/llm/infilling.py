"""Fill-in-the-middle examples: a text is cut in three, and the middle is moved to its end.

A model trained on such texts learns to write what stands between a given beginning and end. A text
is cut between tokens: whole runs of letters A to Z, or single other characters. Cuts are found in
the bytes of the text. What they mean in characters follows from a sparse index of exceptions: the
places of the characters of more than one byte, with the bytes that these add up to. Everything
between them is plain arithmetic, so a text without such characters needs no index at all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.tables import corpus_table, free_name

#: What marks the beginning, the end and the middle of a text. Texts that hold a mark stay plain.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentage of texts that are cut, and of these the percentage whose end comes first.
CUT, SUFFIX_FIRST = 90, 20

#: Bytes that are looked at together.
BLOCK = 1 << 16

_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


class Tokens:
    """Where the tokens of a UTF-8 text begin, in bytes and in characters."""

    def __init__(self, data: np.ndarray):
        letter = _LETTER[data]
        self._opens = (data & 0xC0) != 0x80
        self._opens[1:] &= ~(letter[1:] & letter[:-1])
        blocks = np.arange(0, len(data), BLOCK)
        counts = np.add.reduceat(self._opens, blocks, dtype=np.int64) if len(data) else np.zeros(0, np.int64)
        self._before = np.append(0, np.cumsum(counts))
        self.bytes, self.count = len(data), int(self._before[-1])
        # The exception index: characters of more than one byte, and their excess bytes so far.
        self._wide = np.flatnonzero(data >= 0xC0)
        lead = data[self._wide]
        self._excess = np.append(0, np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0)))

    def byte(self, token: int) -> int:
        """The first byte of a token; the end of the text for the token after the last."""
        if token >= self.count:
            return self.bytes
        block = int(np.searchsorted(self._before, token, "right")) - 1
        inside = np.flatnonzero(self._opens[block * BLOCK:(block + 1) * BLOCK])
        return block * BLOCK + int(inside[token - self._before[block]])

    def character(self, byte: int) -> int:
        """The number of characters before a byte at which one begins."""
        return byte - int(self._excess[np.searchsorted(self._wide, byte)])


def _rearranged(text: pa.Array, one: pa.Array, two: pa.Array, cut: pa.Array, order: pa.Array) -> pa.Array:
    """The struct ``_RESULT`` for each text, by four draws."""
    marks = (PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode())
    rows = []
    for value, *drawn in zip(text, *(np.asarray(column) for column in (one, two, cut, order))):
        raw = value.as_buffer().to_pybytes() if value.is_valid else b""
        tokens = Tokens(np.frombuffer(raw, np.uint8))
        if not raw or drawn[2] % 100 >= CUT or any(mark in raw for mark in marks):
            rows.append((tokens.count, "plain", None, None, raw))
            continue
        first, last = (tokens.byte(int(t)) for t in sorted(d % (tokens.count + 1) for d in drawn[:2]))
        prefix, middle, suffix = raw[:first], raw[first:last], raw[last:]
        spm = drawn[3] % 100 < SUFFIX_FIRST
        parts = (marks[1], suffix, marks[0], prefix) if spm else (marks[0], prefix, marks[1], suffix)
        before = tokens.character(first)
        rows.append((tokens.count, "spm" if spm else "psm", before, tokens.character(last) - before,
                     b"".join((*parts, marks[2], middle))))
    n, form, before, within, output = zip(*rows) if rows else ((),) * 5
    return pa.StructArray.from_arrays(
        [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(before, pa.int64()),
         pa.array(within, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
        names=["n", "form", "prefix_chars", "middle_chars", "output"])


_RESULT = "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>"


def draws(key: Column, seed: int = 1) -> list[Column]:
    """Four numbers below 2**32 that depend on the key (its text) and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substr(digest, F.lit(1 + 8 * k), F.lit(8)), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", into: str = "infilling",
                   seed: int = 1) -> DataFrame:
    """``docs`` with a struct column ``into``: n, form, prefix_chars, middle_chars, output.

    ``output`` is the text to train on. Its ``form`` is ``plain`` (unchanged), ``psm`` (beginning,
    end, middle) or ``spm`` (end, beginning, middle); ``n`` counts the tokens, and the lengths of
    beginning and middle are in characters (null if plain). Cuts and form follow from the id, so a
    repeated run gives the same output; rows with the same id are cut by the same draws, and a null
    id counts as an empty one. Null and empty texts, and texts that hold a mark, are plain. An
    empty table gives an empty result. A column that is named ``into`` already is an error.
    """
    if free_name(docs, into) != into:
        raise ValueError(f"there is a column {into} already")
    rearrange = F.arrow_udf(_rearranged, _RESULT)
    return docs.withColumn(into, rearrange(F.col(text_col).cast("string"), *draws(F.col(id_col), seed)))


def restored(result: Column) -> Column:
    """The original text, from the ``form`` and ``output`` that ``fill_in_middle`` gives."""
    output = result["output"]
    parts = F.split(F.substr(output, F.lit(len(PREFIX) + 1)), f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(result["form"] == "psm", F.concat(parts[0], parts[2], parts[1]))
            .when(result["form"] == "spm", F.concat(parts[1], parts[2], parts[0])).otherwise(output))


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its form, the lengths of its parts, and digests of what a model would
    read and of the text that can be rebuilt from it."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    made = fill_in_middle(docs)
    result = F.col("infilling")
    return made.select("doc_id", "infilling.n", "infilling.form", "infilling.prefix_chars", "infilling.middle_chars",
                       F.sha2(result["output"], 256).alias("output_sha256"),
                       F.sha2(restored(result), 256).alias("restored_sha256"))
