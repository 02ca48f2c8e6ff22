"""Pieces shared by the DuckDB statements that sit beside the Spark jobs.

Each statement says in plain SQL what its job returns, over tables registered under their own names; tests
run them in DuckDB and compare with the Spark result.
"""

from __future__ import annotations


def ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def pct_sql(num: str, den: str, scale: int = 2, factor: int = 100) -> str:
    """``factor * num / den`` rounded half up to ``scale`` decimals, exactly, NULL for 0."""
    k = factor * 10 ** scale
    return (f"CAST((CAST({num} AS HUGEINT) * {2 * k} + CAST({den} AS HUGEINT)) "
            f"// (2 * CAST(nullif({den}, 0) AS HUGEINT)) AS DOUBLE) / {10 ** scale}")


def json_values_sql(table: str, column: str, keep: str = "") -> str:
    """Rows ``(<keep columns>, val)``: one per value of the JSON text in ``column``; ``keep`` is a
    comma-separated list of columns of ``table`` to carry along.

    Arrays give elements, objects values, scalars themselves; JSON null gives NULL; booleans read
    as 1 and 0; nested arrays and objects as JSON text. Invalid text gives nothing.
    """
    keep_cols = "".join(f"src.{c.strip()}, " for c in keep.split(",")) if keep else ""
    return f"""
      SELECT {keep_cols}CASE j.type
               WHEN 'VARCHAR' THEN j.value ->> '$'
               WHEN 'BOOLEAN' THEN CASE WHEN CAST(j.value AS VARCHAR) = 'true' THEN '1' ELSE '0' END
               WHEN 'NULL' THEN NULL
               ELSE CAST(j.value AS VARCHAR) END AS val
      FROM {table} AS src,
           json_each(CASE WHEN json_valid(src.{column}) THEN src.{column} END) AS j"""


def json_tokens_sql(table: str, column: str, keep: str = "") -> str:
    """Rows ``(<keep columns>, token)``: normalized, non-blank values of the JSON list column."""
    keep_cols = f"{keep}, " if keep else ""
    return f"""
      SELECT {keep_cols}trim({ascii_lower_sql('val')}, ' ') AS token
      FROM ({json_values_sql(table, column, keep)}) AS v
      WHERE val IS NOT NULL AND trim(val, ' ') <> ''"""
