"""Rankings of counted tokens: full ranking, the printed top k, and shares with an 'other' slice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import ratio_half_up
from skyledger.functions.json_values import json_tokens


def token_counts(df: DataFrame, json_col: str, token: str, count: str = "payload_count") -> DataFrame:
    """One row per normalized token of a JSON list column with the number of elements giving it.

    Aggregation combines map-side, so a token that dominates the data costs one partial row per
    input partition rather than one task's worth of rows.
    """
    return (df.select(F.explode(json_tokens(F.col(json_col))).alias(token))
            .groupBy(token).agg(F.count(F.lit(1)).alias(count)))


def ranked(counts: DataFrame, token: str, count: str = "payload_count") -> DataFrame:
    """The full ranking, count descending; ties are broken by token so the order is repeatable."""
    return counts.orderBy(F.desc(count), F.asc(token))


def top_k(counts: DataFrame, token: str, k: int, count: str = "payload_count") -> DataFrame:
    """The first ``k`` rows of the ranking with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps k rows), so only
    k rows per partition reach the final sort.
    """
    head = counts.orderBy(F.desc(count), F.asc(token)).limit(k)
    w = Window.orderBy(F.desc(count), F.asc(token))
    return head.select(F.row_number().over(w).alias("rank"), token, count)


def shares_with_other(counts: DataFrame, token: str, n: int = 8, count: str = "payload_count",
                      other_label: str = "other") -> DataFrame:
    """Top ``n`` slices plus one ``other`` slice holding the rest, each with its share of the total.

    ``other`` exists only when there are more than ``n`` tokens and always comes last (rank n+1).
    ``is_other`` tells it apart from a real token spelled the same. ``share_pct`` is
    ``100 * count / total`` rounded half up to one decimal on the exact ratio.
    """
    head = top_k(counts, token, n, count).withColumn("is_other", F.lit(False))
    totals = counts.agg(F.count(F.lit(1)).alias("_tokens"), F.sum(count).alias("_total"))
    head_total = head.agg(F.coalesce(F.sum(count), F.lit(0))).scalar()
    other = (totals.where(F.col("_tokens") > n)
             .select(F.lit(n + 1).alias("rank"), F.lit(other_label).alias(token),
                     (F.col("_total") - head_total).cast("long").alias(count),
                     F.lit(True).alias("is_other")))
    slices = head.unionByName(other).withColumn("_total", totals.select("_total").scalar())
    return (slices.select(F.col("rank").cast("int"), token, count,
                          ratio_half_up(count, "_total", 1, factor=100).alias("share_pct"), "is_other")
            .orderBy("rank"))
