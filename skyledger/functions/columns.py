"""Column-level transforms: 0/1 flags, JSON list text, date parts, tokens and exact rounding.

All of them are built from Spark's own expressions so that they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"

# A date that can be split into parts starts with a full date and time, read as written.
DATE_TIME_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Precisions (lower-cased, not trimmed) that keep the month, and those that also keep the day.
MONTH_PRECISIONS = ("month", "day", "hour")
DAY_PRECISIONS = ("day", "hour")


def flag(c: Column | str) -> Column:
    """Boolean to 1 / 0, NULL kept."""
    return F.col(c).cast("int") if isinstance(c, str) else c.cast("int")


def json_list_text(c: Column | str) -> Column:
    """A list as JSON array text; a null list gives ``[]``. Null elements stay JSON null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.to_json(c), F.lit("[]"))


def json_text_or(c: Column | str, default: str) -> Column:
    """JSON text as given, or ``default`` when it is null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(default))


def canonical_json(c: Column) -> Column:
    """JSON text in one canonical spelling, so two texts of the same value compare equal.

    Text that is not valid JSON is kept as it is.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    return F.when(wrapped.isNull(), c).otherwise(F.to_json(F.variant_get(wrapped, "$[0]", "variant")))


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only; other letters such as É keep their case."""
    return F.translate(c, UPPER_ASCII, LOWER_ASCII)


def normalize_token(c: Column) -> Column:
    """ASCII lower case, then leading and trailing spaces (U+0020 only) removed; tabs stay."""
    return F.trim(ascii_lower(c))


def is_blank(c: Column) -> Column:
    """Empty or only spaces (U+0020)."""
    return F.trim(c) == ""


def date_parts(date_utc: Column, precision: Column) -> tuple[Column, Column, Column]:
    """(year, month, day) read as written from a leading ``YYYY-MM-DDTHH:MM:SS``.

    The year is always kept; the month only for month, day or hour precision, the day only for
    day or hour, after lower-casing the precision without trimming it. Text without the leading
    date and time gives three NULLs. No time-zone conversion is applied.
    """
    ok = date_utc.rlike(DATE_TIME_PREFIX)
    p = F.lower(precision)
    year = F.when(ok, F.substring(date_utc, 1, 4).cast("int"))
    month = F.when(ok & p.isin(*MONTH_PRECISIONS), F.substring(date_utc, 6, 2).cast("int"))
    day = F.when(ok & p.isin(*DAY_PRECISIONS), F.substring(date_utc, 9, 2).cast("int"))
    return year, month, day


def ratio_half_up(num: str, den: str, scale: int, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half up to ``scale`` decimals, exactly.

    ``num`` and ``den`` name non-negative integer columns. The rounding is done in integer
    arithmetic on 38-digit decimals, ``floor((2*k*num + den) / (2*den)) / 10^scale`` with
    ``k = factor * 10^scale``, so ties never depend on binary floating point. A zero or null
    denominator gives NULL.
    """
    k = factor * 10 ** scale
    return F.expr(
        f"CAST((CAST({num} AS DECIMAL(38,0)) * {2 * k} + CAST({den} AS DECIMAL(38,0))) "
        f"div (CAST(nullif({den}, 0) AS DECIMAL(38,0)) * 2) AS DOUBLE) / {10 ** scale}")


def pct_half_up(num: str, den: str, scale: int = 2) -> Column:
    """``100 * num / den`` rounded half up to ``scale`` decimals, NULL when ``den`` is 0."""
    return ratio_half_up(num, den, scale, factor=100)
