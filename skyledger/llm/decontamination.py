"""Benchmark items that leaked into documents, with a few edits allowed.

If an item of ``m`` characters stands in a document with at most ``k`` edits, then of ``k + 1``
pieces of the item at least one stands there unchanged. All pieces of all items are looked up at
once by an Aho-Corasick automaton; around every hit, Myers' bit-parallel algorithm computes the
edit distance of the whole item. Items are sent to the tasks in blocks of bounded size, one pass
over the documents each; whole texts are searched, and no text is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.tables import corpus_table, free_name, numbered

#: Edits allowed for each character of an item.
ERROR_RATE = 0.08
#: Shorter items are easily found inside other words: what matches them has to stand alone.
LEAST_CHARS = 32
#: Characters of items searched in one pass.
BLOCK_CHARS = 4_000_000


def plain(text: str | None) -> str:
    """Lower case, with single blanks between words."""
    return " ".join((text or "").lower().split())


def best_distance(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and any part of ``text``, and where it ends."""
    full = (1 << len(item)) - 1
    last = 1 << len(item) - 1
    where: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        where[char] |= 1 << i
    plus, minus, score = full, 0, len(item)
    best = (score, 0)
    for end, char in enumerate(text, 1):
        same = where.get(char, 0)
        down = same | minus
        across = ((same & plus) + plus ^ plus) | same
        up = minus | ~(across | plus) & full
        less = plus & across
        score += bool(up & last) - bool(less & last)
        up, less = up << 1 & full, less << 1 & full
        plus, minus = less | ~(down | up) & full, up & down
        if score < best[0]:
            best = (score, end)
    return best


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word of ``text`` goes on across ``start`` or ``end``."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()
                   for at in (start, end))


def short_matches(item: str, budget: int, text: str, place: int) -> Iterator[tuple[int, int]]:
    """(distance, end) of what stands alone near ``place`` and is the item, or has a few edits."""
    end = place + len(item)
    if place >= 0 and text[place:end] == item and stands_alone(text, place, end):
        yield 0, end
    elif budget:
        start = max(0, place - budget)
        distance, length = best_distance(item, text[start:end + budget])
        # Read backwards from its end, the same match shows where it begins.
        _, back = best_distance(item[::-1], text[start:start + length][::-1])
        if distance <= budget and stands_alone(text, start + length - back, start + length):
            yield distance, start + length


def leak_finder(items: list[tuple[int, str]], error_rate: float = ERROR_RATE
                ) -> Callable[[str], list[tuple[int, int, int]]]:
    """A function from a plain text to the (item, distance, end) it holds, each item once."""
    automaton = ahocorasick.Automaton()
    budgets = [int(error_rate * len(text)) for _, text in items]
    for number, (_, text) in enumerate(items):
        pieces = budgets[number] + 1
        cuts = [len(text) * i // pieces for i in range(pieces + 1)]
        for start, end in zip(cuts, cuts[1:]):
            piece = text[start:end]
            automaton.add_word(piece, [*automaton.get(piece, []), (number, end)])
    if items:
        automaton.make_automaton()

    def find(text: str) -> list[tuple[int, int, int]]:
        begins = defaultdict(set)
        for at, hits in automaton.iter(text) if items else ():
            for number, end in hits:
                begins[number].add(at + 1 - end)
        found = []
        for number, places in begins.items():
            item, budget = items[number][1], budgets[number]
            if len(item) < LEAST_CHARS:
                matches = [m for place in places for m in short_matches(item, budget, text, place)]
                found += [(items[number][0], *min(matches))] if matches else []
                continue
            exact = text.find(item)
            if exact >= 0:
                found.append((items[number][0], 0, exact + len(item)))
                continue
            best = (budget + 1, 0)
            done = -1
            for place in sorted(places):
                start, stop = max(0, place - budget), place + len(item) + budget
                if stop <= done:
                    continue
                distance, end = best_distance(item, text[start:stop])
                best, done = min(best, (distance, start + end)), stop
            if best[0] <= budget:
                found.append((items[number][0], *best))
        return found

    return find


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """(id, item, distance, end): the benchmark items that each document holds.

    Case and the kind of white space do not count. ``distance`` is the number of edits, at most
    0.08 per character of the item, and ``end`` where the best match ends in the document's
    plain text. Matches of items under 32 characters count only if they begin and end with a word.
    Null or empty items and null or empty documents match nothing; repeated rows are reported each.
    Empty tables give an empty result.
    """
    kinds = [f"`{name}` {df.schema[name].dataType.simpleString()}"
             for df, name in ((docs, id_col), (benchmark, item_col))]
    kinds = [k.split(" ", 1)[1] for k in kinds]
    items = benchmark.select(F.col(item_col).alias("item"),
                             F.col(item_text_col).cast("string").alias("text"))
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    passes = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        chosen = [(i, plain(row.text)) for i, row in enumerate(rows)]
        chosen = [(i, text) for i, text in chosen if text]
        names = pa.array([row.item for row in rows])

        def search(batches: Iterator[pa.RecordBatch], chosen=chosen,
                   names=names) -> Iterator[pa.RecordBatch]:
            find = leak_finder(chosen)
            for batch in batches:
                hits = [(i, *hit) for i, text in enumerate(batch.column(1))
                        for hit in find(plain(text.as_py()))]
                row, item, distance, end = (pa.array(c, pa.int64())
                                            for c in (zip(*hits) if hits else [[]] * 4))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), names.take(item), distance, end],
                    names=["id", "item", "distance", "end"])

        passes.append(texts.mapInArrow(
            search, f"id {kinds[0]}, item {kinds[1]}, distance long, end long"))
    return reduce(DataFrame.unionAll, passes)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. ``docs`` must be a stored table."""
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    leaks = find_leaks(rows, benchmark, row, text_col).select(F.col("id").alias(row)).distinct()
    return rows.join(leaks, row, "left_anti").drop(row)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its edit distance."""
    return find_leaks(corpus_table(spark, tables_dir, "documents"),
                      corpus_table(spark, tables_dir, "benchmark")) \
        .select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "distance", "end")
