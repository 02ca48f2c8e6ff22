"""Words, hashes and shingles of whole texts as numpy arrays, for use inside Spark tasks.

Arrow hands a batch of texts over as one byte buffer with offsets. These helpers cut the buffer
into slices of a bounded size (a longer text gets a slice of its own), find the words of all its
texts at once and hash any span of bytes in constant time from running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes that are neither ASCII letters or digits nor part of another character.
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**64, 256, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def uniform(h: np.ndarray) -> np.ndarray:
    """Hashes as numbers in (0, 1)."""
    return ((h >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base (or of its inverse) modulo 2**64."""
    size = max(SLICE_BYTES, 1 << max(0, n - 1).bit_length())
    return _powers(pow(_BASE, -1, 2**64) if inverse else _BASE, size)[:n]


class Texts(NamedTuple):
    """Consecutive texts of a batch: rows ``first`` to ``first + len(offsets) - 1``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """All words of some texts; text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column (null: empty) in slices of about ``max_bytes``."""
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Texts(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def find_words(texts: Texts, separators: np.ndarray = _IS_SPACE) -> Words:
    """Words are the longest runs without separators; none crosses a text's end."""
    space = separators[texts.data]
    opens = np.concatenate([[True], space[:-1]])[:len(space)]
    closes = np.concatenate([space[1:], [True]])[:len(space)]
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(space))]
    opens[edges] = True
    closes[edges - 1] = True
    starts = np.flatnonzero(opens & ~space)
    ends = np.flatnonzero(closes & ~space) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def running_hash(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hash`` hashes any span of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans, equal for equal bytes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts])


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    return span_hash(running_hash(texts.data), words.starts, words.ends)


def shingles(hashes: np.ndarray, bounds: np.ndarray,
             size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the texts' bounds among them.

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(made)])
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    text = np.repeat(np.arange(len(counts)), made)
    at = np.arange(out_bounds[-1]) - out_bounds[text] + bounds[text]
    rolled = np.zeros(len(at), np.uint64)
    short = np.flatnonzero(counts[text] < size)
    for k in range(size):
        part = padded[at + k]
        part[short[k >= counts[text[short]]]] = 0
        rolled = rolled * np.uint64(_BASE) + part
    return mix(rolled), out_bounds


def occurrences(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, hash) pairs with how often each occurs: texts, hashes, counts."""
    order = np.argsort(mix(hashes) ^ mix(text.astype(np.uint64) + np.uint64(1)))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return text[at], hashes[at], np.diff(np.append(at, len(text)))


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
