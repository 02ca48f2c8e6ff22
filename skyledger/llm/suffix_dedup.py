"""Removal of long byte strings that occur more than once anywhere in the corpus.

Sorting every suffix of a large corpus is out of reach, and needless: most strings share nothing
with another one. The operator narrows down what has to be sorted, without missing a repeat.

1. Every string of 400 bytes is assigned to an anchor: the place within it where a 100-byte gram
   has the least hash. Equal strings have equal anchors, so strings with a unique gram are unique.
   About one place in 150 is an anchor, and only its hashes are shuffled.
2. The strings of an anchor are neighbours and overlap. If all bytes around an anchor equal those
   around another one (copies of documents, shared passages), all its strings are repeats.
3. What is left are the edges of repeated passages. Their suffixes are sorted in two stages: only
   suffixes smaller than their successor are compared directly; the others follow from a scan of
   the buckets of first bytes. Neighbours with 400 bytes in common are repeats.

Bytes around anchors with very many different surroundings are not sorted in one task: there,
each string is hashed and counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import words as wd
from skyledger.llm.tables import corpus_table, free_name, join_counted, numbered
from skyledger.session import scratch_root

#: Bytes of a string that may not occur twice, and of the grams that serve as anchors.
LENGTH, GRAM = 400, 100
#: Most different surroundings of one anchor that are sorted together (about 2 MB).
MOST_SORTED = 3000
#: Bytes of surroundings sorted at once.
SORT_BYTES = 400_000


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, text) to one row per anchor: gram, hash of all its strings, first and last start."""
    for batch in batches:
        for part in wd.slices(batch.column(1)):
            n = len(part.data)
            if n < LENGTH:
                continue
            sums = wd.running_hash(part.data)
            grams = wd.mix((sums[GRAM:] - sums[:-GRAM]) * wd.powers(n + 1, True)[:n - GRAM + 1])
            # Half of the hash, then the place: equal grams resolve to the first one.
            least = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
            reach, span = 1, LENGTH - GRAM + 1
            while reach < span:
                step = min(reach, span - reach)
                least = np.minimum(least[:-step], least[step:])
                reach += step
            text = np.repeat(np.arange(len(part.offsets) - 1), np.diff(part.offsets))[:len(least)]
            starts = np.flatnonzero(np.arange(len(least)) + LENGTH <= part.offsets[text + 1])
            at = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            new = np.flatnonzero(np.diff(at, prepend=-1))
            first, at = starts[new], at[new]
            last = starts[np.append(new[1:], len(starts)) - 1] if len(new) else first
            whole = wd.mix(wd.span_hash(sums, first, last + LENGTH) + (at - first).astype(np.uint64))
            text = text[first]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(part.first + text)),
                 pa.array(grams[at].view(np.int64)), pa.array(whole.view(np.int64)),
                 pa.array(first - part.offsets[text]), pa.array(last - part.offsets[text])],
                names=["row", "gram", "whole", "first", "last"])


def suffix_order(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``starts`` in the order of the suffixes of ``data``, compared up to ``LENGTH`` bytes.

    ``data`` holds texts that each end with a 0 byte and have none elsewhere. Suffixes smaller than
    their successor are sorted directly. The others are placed by a scan of all suffixes in
    order: each one appends its predecessor to the bucket of the predecessor's first byte.
    """
    rise = np.diff(data.astype(np.int16), append=0)
    places = np.arange(len(data))
    step = np.minimum.accumulate(np.where(rise != 0, places, len(data) - 1)[::-1])[::-1]
    small = (rise[step] > 0) | (data == 0)
    anchor = np.minimum.accumulate(np.where(small, places, len(data))[::-1])[::-1]
    direct = np.unique(anchor[starts])
    padded = np.concatenate([data, np.zeros(LENGTH, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, LENGTH)[direct]
    ended = np.minimum.accumulate(np.where(data == 0, places, len(data))[::-1])[::-1][direct] - direct
    for i in np.flatnonzero(ended < LENGTH):
        rows[i, ended[i]:] = 0
    direct = direct[np.argsort(rows.view(f"S{LENGTH}").ravel(), kind="stable")]

    wanted = np.zeros(len(data) + 1, np.int8)  # suffixes placed by the scan
    np.add.at(wanted, starts[~small[starts]], 1)
    chain = starts[~small[starts]] + 1
    while len(chain := chain[~small[chain]]):
        chain = chain[wanted[chain] == 0]
        wanted[chain] = 1
        chain = chain + 1
    induced, first = wanted.tobytes(), data.tobytes()
    edges = np.searchsorted(data[direct], np.arange(257))
    buckets: list[list[int]] = [[] for _ in range(256)]
    order: list[int] = []
    for byte in range(256):
        bucket = buckets[byte]
        for suffix in bucket:  # grows while it is scanned
            if induced[suffix - 1]:
                buckets[first[suffix - 1]].append(suffix - 1)
        for suffix in (later := direct[edges[byte]:edges[byte + 1]].tolist()):
            if induced[suffix - 1]:
                buckets[first[suffix - 1]].append(suffix - 1)
        order += bucket
        order += later
    is_start = np.zeros(len(data), bool)
    is_start[starts] = True
    found = np.array(order, np.int64)
    return found[is_start[found]]


def repeated_starts(pieces: list[bytes]) -> list[np.ndarray]:
    """Per piece the starts of its 400-byte strings that start elsewhere in the pieces too."""
    # Text is UTF-8, which has no byte 255: adding 1 frees 0 for the ends.
    data = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8) + np.uint8(1)
    ends = np.cumsum([len(p) + 1 for p in pieces])
    begins = ends - [len(p) + 1 for p in pieces]
    counts = np.array([len(p) - LENGTH + 1 for p in pieces])
    piece = np.repeat(np.arange(len(pieces)), counts)
    starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + begins[piece]
    order = suffix_order(data, starts)
    hashes = wd.span_hash(wd.running_hash(data), order, order + LENGTH)
    same = hashes[1:] == hashes[:-1]
    repeated = np.zeros(len(data), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return [np.flatnonzero(repeated[a:b]) for a, b in zip(begins, ends)]


def _sorted_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor's list of surroundings) to the repeated spans in those that occur once."""
    for batch in batches:
        flat = batch.column(0).flatten()
        fields = {f.name: flat.field(i) for i, f in enumerate(flat.type)}
        sizes = np.cumsum(batch.column(0).value_lengths().to_numpy())
        alone = fields["n"].to_numpy() == 1
        first, data = fields["first"].to_numpy(), fields["bytes"]
        begin, total = 0, 0
        row, start, end = [], [], []
        for group, stop in enumerate(sizes):
            total += sum(len(data[i].as_buffer()) for i in range(sizes[group - 1] if group else 0, stop))
            if total < SORT_BYTES and stop < len(flat):
                continue
            for i, found in enumerate(repeated_starts(data.slice(begin, stop - begin).to_pylist()),
                                      begin):
                if alone[i] and len(found):
                    cuts = np.flatnonzero(np.diff(found) > 1)
                    opens, closes = found[np.append(0, cuts + 1)], found[np.append(cuts, -1)]
                    row += [i] * len(opens)
                    start += (first[i] + opens).tolist()
                    end += (first[i] + closes + LENGTH).tolist()
            begin, total = stop, 0
        yield pa.RecordBatch.from_arrays(
            [fields["row"].take(pa.array(row, pa.int64())), pa.array(start, pa.int64()),
             pa.array(end, pa.int64())], names=["row", "start", "end"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, first, n, bytes) to the hash of every 400-byte string."""
    for batch in batches:
        for i, piece in enumerate(batch.column(3)):
            sums = wd.running_hash(np.frombuffer(piece.as_buffer(), np.uint8))
            at = np.arange(len(sums) - LENGTH)
            keys = wd.span_hash(sums, at, at + LENGTH).view(np.int64)
            same = pa.array(np.full(len(at), i))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), batch.column(0).take(same), batch.column(2).take(same),
                 pa.array(at + batch.column(1)[i].as_py())], names=["key", "row", "n", "start"])


def _cut(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Overlapping and touching spans merged, and the bytes outside them."""
    merged, kept = [], []
    for whole, found in zip(text, spans):
        whole = whole.as_buffer() if whole.is_valid else b""
        out: list[dict] = []
        for span in sorted(found.as_py() or (), key=lambda s: s["start"]):
            if out and span["start"] <= out[-1]["end"]:
                out[-1]["end"] = max(out[-1]["end"], span["end"])
            else:
                out.append(dict(span))
        edges = [0, *(e for s in out for e in (s["start"], s["end"])), len(whole)]
        view = memoryview(whole)
        kept.append(b"".join(view[a:b] for a, b in zip(edges[::2], edges[1::2])))
        merged.append(out)
    return pa.StructArray.from_arrays(
        [pa.array(merged, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
         pa.array(kept, pa.binary())], names=["spans", "kept"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(row, text) to (row, start, end): spans of bytes made of repeated strings; they overlap."""
    anchors = texts.mapInArrow(_anchors, "row long, gram long, whole long, first long, last long")
    shared = anchors.groupBy("gram").count().where("count > 1").checkpoint()
    anchors = join_counted(anchors, shared, ["gram"], "count", ["row", "first"]).drop("count").checkpoint()
    around = (anchors.groupBy("gram", "whole")
              .agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "last")).alias("one"))
              .checkpoint())
    copies = around.where("n > 1").select("gram", "whole", "n")
    copied = (join_counted(anchors, copies, ["gram", "whole"], "n", ["row", "first"])
              .select("row", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end")))
    edges = (around.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
             .where("kinds > 1 AND least = 1").select("gram", "kinds").checkpoint())
    part = F.substr(F.col("text").cast("binary"), F.col("first") + 1,
                    F.col("last") - F.col("first") + LENGTH)
    pieces = (join_counted(around, edges, ["gram"], "kinds", ["whole"]).select("gram", "kinds", "n", "one.*").join(texts, "row")
              .select("gram", "kinds", F.struct("row", "first", "n", part.alias("bytes"))
                      .alias("piece")).checkpoint())
    few = (pieces.where(F.col("kinds") <= MOST_SORTED).groupBy("gram")
           .agg(F.collect_list("piece").alias("pieces")).select("pieces")
           .mapInArrow(_sorted_edges, "row long, start long, end long"))
    many = pieces.where(F.col("kinds") > MOST_SORTED).select("piece.*") \
        .mapInArrow(_strings, "key long, row long, n long, start long")
    twice = many.groupBy("key").count().where("count > 1").select("key")
    counted = many.where("n = 1").join(twice, "key") \
        .select("row", "start", (F.col("start") + LENGTH).alias("end"))
    return copied.unionAll(few).unionAll(counted)


def cut_repeats(docs: DataFrame, text_col: str = "text", into: str = "repeats") -> DataFrame:
    """``docs`` with a struct column ``into``: the removed byte ``spans`` and the ``kept`` bytes.

    A byte is removed if it lies in a string of 400 bytes that also starts elsewhere, in the same
    text or another one, overlaps included. All strings are judged on the texts as given, so every
    copy goes, the first one too. Null and short texts lose nothing; null counts as empty. Kept
    bytes may begin or end within a character. An empty table gives an empty result. ``docs`` must
    be a stored table (see ``numbered``).
    """
    scratch_root(docs.sparkSession)
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    spans = repeated_spans(rows.select(F.col(row).alias("row"),
                                       F.col(text_col).cast("string").alias("text")))
    found = spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans")) \
        .select(F.struct("row", "spans").alias(into))
    text: Column = F.col(text_col).cast("string").cast("binary")
    cut = F.arrow_udf(_cut, "struct<spans:array<struct<start:bigint,end:bigint>>,kept:binary>")
    return (rows.join(found, F.col(row) == F.col(f"{into}.row"), "left")
            .withColumn(into, cut(text, F.col(f"{into}.spans"))).drop(row))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document what the removal of repeated strings takes away and leaves."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    spans = F.col("repeats.spans")
    removed = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"), F.size(spans).cast("long").alias("n_spans"),
        F.sha2("repeats.kept", 256).alias("kept_sha256"))
