"""Exact copies by progressive refinement: length, then a hash of the start, then of everything.

Most documents are told apart by their length and a hash of their first characters. Only
documents that share both with another one have their full content hashed. Which ones share is
kept as a set of hash buckets of fixed size, small enough to send to every task, so texts are
hashed where they are read and only digests are shuffled. With very many documents all buckets
fill up and more texts than needed are hashed; the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.tables import corpus_table, free_name, numbered, without_spaces

#: Characters hashed in the second step.
PREFIX_CHARS = 64
#: Buckets of (length, start) pairs; bounds what is broadcast to about 16 MB.
BUCKETS = 1 << 20


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest_col: str | None = None, into: str = "copies") -> DataFrame:
    """``docs`` with a struct column ``into``: digest, keep_id, group_size, kept.

    Texts are copies when equal without white space; null counts as empty. Of equal texts the
    row with the most characters stays, then the one with the smallest id (null last), then the
    first row. ``digest`` is the SHA-256 of the text without white space; it is null for texts
    that were never hashed in full. A caller that has this digest for every row anyway names its
    column in ``digest_col``. An empty table gives an empty result. ``docs`` must be a stored
    table (see ``numbered``).
    """
    row, work = free_name(docs, "row"), free_name(docs, "refined")
    bare = without_spaces(F.col(text_col))
    rows = numbered(docs, row).withColumn(work, F.struct(
        F.length(bare).alias("length"),
        F.xxhash64(F.substring(bare, 1, PREFIX_CHARS)).alias("start"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("points")))
    bucket = F.pmod(F.xxhash64(f"{work}.length", f"{work}.start"), F.lit(BUCKETS))
    shared = (rows.groupBy(F.col(f"{work}.length"), F.col(f"{work}.start"), bucket.alias("bucket"))
              .count().where("count > 1").select("bucket").distinct()
              .select(F.struct("bucket").alias(into)))
    digest = F.col(digest_col) if digest_col else F.sha2(bare, 256)
    hashed = (rows.join(F.broadcast(shared), bucket == F.col(f"{into}.bucket"), "left")
              .withColumn(work, F.col(work).withField(
                  "digest", F.when(F.col(into).isNotNull(), digest))).drop(into))
    # Rows that cannot have a copy get a key of their own, so that nulls do not meet in one task.
    key = F.coalesce(f"{work}.digest", F.col(row).cast("string"))
    first = F.min(F.struct(-F.col(f"{work}.points"), F.col(id_col).isNull(),
                           F.col(id_col).alias("id"), F.col(row).alias("row")))
    groups = (hashed.where(F.col(f"{work}.digest").isNotNull())
              .groupBy(F.col(f"{work}.digest").alias("digest"))
              .agg(F.count("*").alias("size"), first.alias("first")).where("size > 1")
              .select(F.struct("*").alias(into)))
    alone = F.col(into).isNull()
    return (hashed.join(groups, key == F.col(f"{into}.digest"), "left")
            .withColumn(into, F.struct(
                (F.col(digest_col) if digest_col else F.col(f"{work}.digest")).alias("digest"),
                F.when(alone, F.col(id_col)).otherwise(F.col(f"{into}.first.id")).alias("keep_id"),
                F.coalesce(f"{into}.size", F.lit(1).cast("long")).alias("group_size"),
                (alone | (F.col(f"{into}.first.row") == F.col(row))).alias("kept")))
            .drop(row, work))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts."""
    into = free_name(docs, "copies")
    return mark_copies(docs, id_col, text_col, into=into).where(f"{into}.kept").drop(into)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays, the size of its group and the text's digest."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    digests = docs.withColumn("text_sha256", F.sha2(without_spaces(F.col("text")), 256))
    return mark_copies(digests, digest_col="text_sha256").select(
        "doc_id", "copies.keep_id", "copies.group_size", "copies.kept", "text_sha256")


DOCUMENT_COPIES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best = 1 AS kept, text_sha256
FROM hashed
WINDOW best AS (PARTITION BY text_sha256 ORDER BY points DESC, doc_id NULLS LAST)
"""
