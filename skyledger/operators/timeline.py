"""Per-key event timelines: the time of each event's predecessor, without one task per hot key.

A plain ``lag(ts) OVER (PARTITION BY key ORDER BY ts)`` sends every row of a key to one task,
so a key that holds a large share of all rows (one booster core flies far more than others)
serialises the job. Here the window runs per ``(key, time bucket)``; the first row of a bucket
takes the last time of the key's previous non-empty bucket, found from a small per-bucket
aggregate. The result equals the plain window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def previous_time(df: DataFrame, key: str, ts: str, out: str = "prev_ts",
                  bucket_seconds: int = DAY_SECONDS, tie_break: tuple[str, ...] = ()) -> DataFrame:
    """Add ``out``: the ``ts`` of the row just before, among rows of the same non-null ``key``.

    Rows are ordered by ``ts`` (then ``tie_break``). Rows with NULL ``ts`` get NULL and are never a
    predecessor; the first dated row of a key gets NULL. Among rows with equal ``ts`` the first
    gets the earlier time and the others that same ``ts`` (a gap of zero). Rows with a NULL key
    get NULL.
    """
    bucket = F.floor(F.col(ts) / F.lit(bucket_seconds))
    dated = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn("_bucket", bucket)
    within = dated.withColumn(
        "_prev_in_bucket", F.lag(ts).over(Window.partitionBy(key, "_bucket").orderBy(ts, *tie_break)))
    ends = (dated.groupBy(key, "_bucket").agg(F.max(ts).alias("_bucket_end"))
            .withColumn("_prev_bucket_end",
                        F.lag("_bucket_end").over(Window.partitionBy(key).orderBy("_bucket")))
            .drop("_bucket_end"))
    linked = (within.join(ends, [key, "_bucket"], "left")
              .withColumn(out, F.coalesce("_prev_in_bucket", "_prev_bucket_end"))
              .drop("_bucket", "_prev_in_bucket", "_prev_bucket_end"))
    rest = (df.where(F.col(key).isNull() | F.col(ts).isNull())
            .withColumn(out, F.lit(None).cast(df.schema[ts].dataType)))
    return linked.unionByName(rest)


def span_gap_totals(df: DataFrame, key: str, ts: str, copies: str | None = None) -> DataFrame:
    """One row: the summed gaps between consecutive dated rows of each key, and their number.

    The gaps of one key add up to ``max(ts) - min(ts)`` and number ``count(ts) - 1``, so this is two
    aggregations with map-side combining and no window: a hot key costs nothing extra. Rows whose
    key is NULL form one group of their own. With ``copies`` each row stands for that many equal
    ones. Columns: ``gap_seconds`` (decimal), ``gaps``.
    """
    events = F.sum(copies) if copies else F.count(ts)
    per_key = (df.where(F.col(ts).isNotNull()).groupBy(key)
               .agg((F.max(ts) - F.min(ts)).alias("span"), (events - 1).alias("n")))
    return per_key.agg(F.coalesce(F.sum(F.col("span").cast("decimal(38,0)")),
                                  F.lit(0).cast("decimal(38,0)")).alias("gap_seconds"),
                       F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("gaps"))


def running_total(df: DataFrame, key: str, order: list[str], value: str | list[str],
                  out: str | list[str], bucket_col: str,
                  bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``key`` up to and including
    this one, in ``order``. ``key`` may be NULL (NULL is a group of its own). Several value
    columns may be summed at once by passing lists.

    As in ``previous_time``, the window runs per ``(key, time bucket)`` and each bucket adds the
    totals of the key's earlier buckets, taken from a small per-bucket aggregate, so a dominant
    key is spread over many tasks. ``bucket_col`` is a non-null time column that ``order`` sorts by
    first.
    """
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    bucketed = df.withColumn("_bucket", F.floor(F.col(bucket_col) / F.lit(bucket_seconds)))
    w = (Window.partitionBy(key, "_bucket").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = bucketed
    for i, v in enumerate(values):
        within = within.withColumn(f"_within{i}", F.sum(v).over(w))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = bucketed.groupBy(key, "_bucket").agg(
        *[F.sum(v).alias(f"_total{i}") for i, v in enumerate(values)])
    earlier = earlier.select(
        F.col(key).alias("_k"), F.col("_bucket").alias("_b"),
        *[F.coalesce(F.sum(f"_total{i}").over(before), F.lit(0)).alias(f"_before{i}")
          for i in range(len(values))])
    cond = [F.col(key).eqNullSafe(F.col("_k")), F.col("_bucket") == F.col("_b")]
    joined = within.join(earlier, cond, "left")
    for i, o in enumerate(outs):
        joined = joined.withColumn(o, F.col(f"_within{i}") + F.col(f"_before{i}"))
    return joined.drop("_bucket", "_k", "_b", *[f"_within{i}" for i in range(len(values))],
                       *[f"_before{i}" for i in range(len(values))])


def totals_before(df: DataFrame, key: str, ts: str, values: list[str]) -> DataFrame:
    """One row per non-null ``key`` and ``ts`` of ``df``: the sums of ``values`` over the rows of the
    same key with a lesser ``ts``. Rows at the same time never count for each other."""
    per_time = (df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
                .groupBy(key, ts).agg(*[F.sum(v).alias(v) for v in values]))
    upto = running_total(per_time, key, [ts], values, [f"_upto_{v}" for v in values], bucket_col=ts)
    return upto.select(key, ts, *[(F.col(f"_upto_{v}") - F.col(v)).alias(v) for v in values])
