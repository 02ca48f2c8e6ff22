"""The difference of two states of a table, by whole row values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import canonical_json
from skyledger.functions.json_values import parse_json_value


def _comparable(name: str) -> Column:
    """A column as it is compared: text in a ``*_json`` column by its JSON value."""
    if not name.endswith("_json"):
        return F.col(name)
    return F.when(parse_json_value(F.col(name)).isNull(), F.col(name)).otherwise(
        canonical_json(F.col(name))).alias(name)


def row_changes(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Row values that occur more or less often after than before, with the difference ``copies``.

    A changed row gives its old value with -1 and its new value with 1; a row replaced by an equal one
    gives nothing. Nulls equal nulls. Rows are counted, never listed, so a value that repeats in
    much of the table costs one partial row per input partition."""
    sides = [df.select(*columns, F.lit(n).cast("long").alias("copies")) for df, n in ((before, -1), (after, 1))]
    count = lambda rows: (rows.groupBy(*columns).agg(F.sum("copies").alias("copies"))
                          .where(F.col("copies") != 0))
    differing = count(sides[0].unionByName(sides[1]))
    if not any(c.endswith("_json") for c in columns):
        return differing
    # Most rows stay as they were, to the letter; only the others need their JSON text parsed.
    return count(differing.select(*[_comparable(c) for c in columns], "copies"))
