"""Reading corpus tables, numbering their rows and choosing column names that are still free."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of a corpus folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a row number, so rows with a null or repeated id can be told apart.

    Numbers follow the place of a row in its file, so they only hold from one scan to the next
    (and after a lost executor) for stored tables: pass tables read from files or checkpoints.
    """
    return docs.withColumn(name, F.monotonically_increasing_id())


#: A key that has more than one in this many rows is frequent; its rows are dealt to so many parts.
FREQUENT, PARTS = 1000, 100


def join_counted(rows: DataFrame, keys: DataFrame, on: list[str], count: str, deal_by: list[str]) -> DataFrame:
    """``rows`` joined with ``keys``, a stored table that has every key once.

    Its column ``count`` says how many rows have the key. All rows of a frequent key would meet in
    one task. There are fewer than ``FREQUENT`` such keys at any size of the table, so they are
    broadcast; their rows are dealt to parts by the columns ``deal_by``, and each part meets the key.
    """
    total = keys.agg(F.coalesce(F.sum(count), F.lit(0))).first()[0]
    is_frequent = F.col(count) * FREQUENT > total
    part = free_name(rows, free_name(keys, "part"))
    none, last = F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long")
    frequent = keys.where(is_frequent).select(*on, none.alias(part))
    dealt = F.when(F.col(part).isNull(), none).otherwise(F.pmod(F.xxhash64(*deal_by), F.lit(PARTS)))
    parts = F.when(is_frequent, F.sequence(none, last)).otherwise(F.array(none))
    return (rows.join(F.broadcast(frequent), on, "left").withColumn(part, dealt)
            .join(keys.withColumn(part, F.explode(parts)), [*on, part]).drop(part))


def without_spaces(text: Column) -> Column:
    """``text`` without any white space; null counts as empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), SPACES,
                  F.coalesce(text, F.lit("")))
