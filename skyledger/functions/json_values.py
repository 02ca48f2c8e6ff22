"""The values of JSON text held in a string column, as an array of text.

A list column stored as JSON text may hold an array, an object, a scalar, JSON null or text that
is not JSON at all. The rules, applied per row:

* text that is not exactly one JSON value (empty, truncated, trailing characters) gives nothing;
* an array gives its elements, an object its values, any other value gives itself;
* JSON null gives nothing, ``true`` and ``false`` read as ``1`` and ``0``, strings as their text,
  numbers as their JSON spelling, and a nested array or object as its JSON text.

The parser ignores what follows a complete value, so validity takes two parses: the text has to be
the only element of an array and the value of an object's only key. Text after the value may close
one of the two early, but not both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import is_blank, normalize_token


def parse_json_value(text: Column) -> Column:
    """The variant held in ``text``, or NULL if the text is not exactly one JSON value."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    keyed = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = F.variant_get(listed, "$[1]", "variant").isNull() & keyed.isNotNull()
    return F.when(alone, F.variant_get(listed, "$[0]", "variant"))


def _value_text(e: Column) -> Column:
    kind = F.schema_of_variant(e)
    return (F.when(F.is_variant_null(e), F.lit(None).cast("string"))
            .when(kind == "BOOLEAN", F.when(F.variant_get(e, "$", "boolean"), "1").otherwise("0"))
            .when(kind == "STRING", F.variant_get(e, "$", "string"))
            .when(kind.startswith("ARRAY") | kind.startswith("OBJECT"), F.to_json(e))
            .otherwise(F.variant_get(e, "$", "string")))


def json_values(text: Column) -> Column:
    """``array<string>`` of the values of the JSON text; NULL entries stand for JSON null."""
    v = parse_json_value(text)
    kind = F.schema_of_variant(v)
    elements = (F.when(v.isNull() | F.is_variant_null(v), F.array().cast("array<variant>"))
                .when(kind.startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))
                .when(kind.startswith("OBJECT"),
                      F.map_values(F.try_variant_get(v, "$", "map<string,variant>")))
                .otherwise(F.array(v)))
    return F.transform(elements, _value_text)


def json_tokens(text: Column) -> Column:
    """Normalized tokens of a JSON list column: values that are not null and not blank, with
    ASCII letters lower-cased and outer spaces removed. Repeats are kept."""
    values = F.filter(json_values(text), lambda x: x.isNotNull() & ~is_blank(x))
    return F.transform(values, normalize_token)


def json_array_length(text: Column) -> Column:
    """Number of elements of JSON array text; NULL for anything that is not a valid array."""
    v = parse_json_value(text)
    return F.when(F.schema_of_variant(v).startswith("ARRAY"),
                  F.array_size(F.try_variant_get(v, "$", "array<variant>")))
