"""Checks that decide whether a feed batch may be loaded, and audits of stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from skyledger.schemas import FLAG_COLUMNS, REQUIRED_LAUNCH_FIELDS, REQUIRED_ROCKET_FIELDS


def _any_null(cols: tuple[str, ...]):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def batch_violations(rocket_feed: DataFrame, launch_feed: DataFrame) -> DataFrame:
    """Per batch present in either feed: records missing a required field, and whether the batch
    may be loaded. A record with several missing fields counts once."""
    launch = launch_feed.groupBy("batch").agg(
        F.count_if(_any_null(REQUIRED_LAUNCH_FIELDS)).alias("launch_violations"))
    rocket = rocket_feed.groupBy("batch").agg(
        F.count_if(_any_null(REQUIRED_ROCKET_FIELDS)).alias("rocket_violations"))
    both = launch.join(rocket, "batch", "full_outer")
    lv = F.coalesce("launch_violations", F.lit(0)).cast("long")
    rv = F.coalesce("rocket_violations", F.lit(0)).cast("long")
    return both.select("batch", lv.alias("launch_violations"), rv.alias("rocket_violations"),
                       ((lv == 0) & (rv == 0)).alias("loadable"))


def bad_batches(rocket_feed: DataFrame, launch_feed: DataFrame) -> DataFrame:
    """Batch numbers that may not be loaded; every other batch number is good."""
    bad_launch = launch_feed.where(_any_null(REQUIRED_LAUNCH_FIELDS)).select("batch")
    bad_rocket = rocket_feed.where(_any_null(REQUIRED_ROCKET_FIELDS)).select("batch")
    return bad_launch.unionByName(bad_rocket).distinct()


def only_good(feed: DataFrame, bad: DataFrame) -> DataFrame:
    """Records of loadable batches. The bad-batch list has one row per batch number, so the
    planner broadcasts it once its measured size is under the broadcast threshold."""
    return feed.join(bad, "batch", "left_anti")


def flag_domain(table: DataFrame, table_name: str) -> DataFrame:
    """Per flag column of a stored table: values other than 0 and 1, and NULLs. One scan."""
    cols = FLAG_COLUMNS[table_name]
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(0, 1)).alias(f"b_{c}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
    wide = table.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.col(f"b_{c}").alias("bad_values"),
                                 F.col(f"n_{c}").alias("null_values")) for c in cols])
    return wide.select(F.lit(table_name).alias("table_name"), F.inline(entries))


def column_cells(table: DataFrame, table_name: str) -> DataFrame:
    """Every cell of a table as ``(table_name, column_name, value, is_null, is_blank)``.

    Equal values have equal texts in ``value``: a digest stands for a long text, so that no long
    text is shuffled, and both zeros read the same."""
    cells = []
    for field in table.schema.fields:
        c = value = F.col(f"`{field.name}`")
        blank = F.lit(False)
        if isinstance(field.dataType, StringType):
            blank = c.rlike(r"^\s*$")
            value = F.when(F.length(c) > 64, F.sha2(c, 256)).otherwise(c)
        elif isinstance(field.dataType, DoubleType):
            value = c + F.lit(0.0)
        cells.append(F.struct(F.lit(field.name).alias("column_name"), value.cast("string").alias("value"),
                              c.isNull().alias("is_null"), F.coalesce(blank, F.lit(False)).alias("is_blank")))
    return table.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*cells)))


def null_profile(cells: DataFrame) -> DataFrame:
    """Per (table, column): rows, SQL nulls, blank strings (empty or only white space) and distinct
    non-null values, as one grouped aggregation over the cells of any number of tables. The
    distinct count is planned as a partial aggregation on (table, column, value), so each task
    only ships the distinct values it saw."""
    return cells.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_null").alias("nulls"),
        F.count_if("is_blank").alias("blanks"), F.countDistinct("value").alias("distinct_values"))
