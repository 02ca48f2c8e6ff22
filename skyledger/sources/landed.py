"""Landed feed lines: one JSON object per line, as fetched, before it becomes a typed record.

Each line is classified, in this order:

* ``bad_json``: the body, with surrounding spaces, tabs and newlines removed, is not exactly one
  JSON object (empty text, truncation, trailing characters or a leading byte-order mark);
* ``bad_type``: a field of the feed's record has a non-null value of the wrong JSON kind for its
  column (a quoted ``"false"`` is not a boolean, a quoted ``"12"`` not an integer);
* ``missing_required``: a launch without id, name, flight number or upcoming flag, or a rocket
  without a name;
* ``ok``.

Unknown keys are ignored. Usable lines become typed feed records; the rest go to a quarantine
with their status, so no line is ever dropped silently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, LongType, StringType,
                               StructType)

from skyledger.functions.json_values import parse_json_value
from skyledger.schemas import (FEED_NAMES, REQUIRED_LAUNCH_FIELDS, REQUIRED_ROCKET_FIELDS,
                               struct_type)
from skyledger.sources.store import StoreFiles

# Columns of a feed table that describe the fetch rather than the record.
FETCH_COLUMNS = ("seq", "batch", "fetched_at")

REQUIRED = {"launches": REQUIRED_LAUNCH_FIELDS, "rockets": REQUIRED_ROCKET_FIELDS}

#: Line numbers set aside for each batch.
BATCH_LINES = 2 ** 40

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def trimmed_body(body: Column) -> Column:
    """The body without surrounding spaces, tabs and newlines."""
    return F.regexp_replace(body, r"^[ \t\n]+|[ \t\n]+$", "")


def body_object(body: Column) -> Column:
    """The body as a variant when it is exactly one JSON object, else NULL."""
    v = parse_json_value(trimmed_body(body))
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def _kind_ok(kind: Column, data_type) -> Column:
    if isinstance(data_type, LongType):
        return kind.isin(*INTEGER_KINDS)
    if isinstance(data_type, DoubleType):
        return kind.isin(*INTEGER_KINDS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    if isinstance(data_type, BooleanType):
        return kind == "BOOLEAN"
    if isinstance(data_type, StringType):
        return kind == "STRING"
    if isinstance(data_type, ArrayType):
        return kind.startswith("ARRAY")
    if isinstance(data_type, StructType):
        return kind.startswith("OBJECT")
    return F.lit(True)


def record_fields(feed: str) -> list:
    """The record fields of a feed (its table's columns without the fetch columns)."""
    return [f for f in struct_type(FEED_NAMES[feed]).fields if f.name not in FETCH_COLUMNS]


def _wrong_type(obj: Column, feed: str) -> Column:
    checks = []
    for field in record_fields(feed):
        value = F.variant_get(obj, f"$.{field.name}", "variant")
        present = value.isNotNull() & ~F.is_variant_null(value)
        checks.append(present & ~_kind_ok(F.schema_of_variant(value), field.dataType))
    return reduce(lambda a, b: a | b, checks)


def _missing(obj: Column, feed: str) -> Column:
    fields = REQUIRED.get(feed, ())
    if not fields:
        return F.lit(False)
    checks = []
    for name in fields:
        value = F.variant_get(obj, f"$.{name}", "variant")
        checks.append(value.isNull() | F.is_variant_null(value))
    return reduce(lambda a, b: a | b, checks)


def _per_feed(rule) -> Column:
    """``rule(feed)`` evaluated for the line's own feed; NULL for an unknown feed name."""
    expr = None
    for feed in FEED_NAMES:
        cond = F.col("feed") == feed
        expr = F.when(cond, rule(feed)) if expr is None else expr.when(cond, rule(feed))
    return expr


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and ``record_id`` to every landed line (see the module docstring)."""
    obj = F.col("_obj")
    wrong = _per_feed(lambda feed: _wrong_type(obj, feed))
    missing = _per_feed(lambda feed: _missing(obj, feed))
    rid = F.variant_get(obj, "$.id", "variant")
    status = (F.when(obj.isNull(), "bad_json")
              .when(F.coalesce(wrong, F.lit(False)), "bad_type")
              .when(F.coalesce(missing, F.lit(False)), "missing_required")
              .otherwise("ok"))
    return (lines.withColumn("_obj", body_object(F.col("body")))
            .withColumn("status", status)
            .withColumn("record_id", F.when(F.schema_of_variant(rid) == "STRING",
                                            F.variant_get(rid, "$", "string")))
            .drop("_obj"))


def auto_update_flags(lines: DataFrame) -> DataFrame:
    """Per launch line whose body is one JSON object: the resolved ``auto_update`` flag.

    An absent key means 1; an explicit JSON null stays NULL; true and false give 1 and 0; any
    other value gives NULL. Key matching is exact and case-sensitive.
    """
    obj = body_object(F.col("body"))
    launches = lines.where(F.col("feed") == "launches").select("line_id", obj.alias("_obj"))
    value = F.variant_get(F.col("_obj"), "$.auto_update", "variant")
    flag = (F.when(value.isNull(), F.lit(1))
            .when(F.is_variant_null(value), F.lit(None))
            .when(F.schema_of_variant(value) == "BOOLEAN",
                  F.variant_get(value, "$", "boolean").cast("int")))
    return launches.where(F.col("_obj").isNotNull()).select("line_id", flag.cast("int").alias("auto_update"))


def numbered_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """``file``, ``position`` (from 1, in the order of the file) and ``value`` of every line.

    ``lines`` is read as text. A large file is read in several pieces at once; how many lines the
    pieces before it hold is known from a count per piece, so positions do not depend on the cut."""
    lines = lines.select(*keep, "value", F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_block_start").alias("_piece"),
                         F.monotonically_increasing_id().alias("_at"))
    before = Window.partitionBy("file").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (lines.groupBy("file", "_piece").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
              .withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0))))
    # One row per piece: sent to every task, it spares the lines a shuffle that would put whole pieces in one.
    return lines.join(F.broadcast(pieces), ["file", "_piece"]).select(
        *keep, "file", (F.col("_before") + F.col("_at") - F.col("_first") + 1).alias("position"), "value")


def read_json_files(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """The JSON files under ``<folder>/<feed>/batch=<number>/`` as landed lines.

    Files named ``*.jsonl`` hold one record per line and are read in pieces. Any other file is read
    whole; it holds one list of records or one record per line, and one that starts like a list but
    is none becomes a single, unreadable line. Within a batch, records are numbered from 0 by path and
    position. A feed without a folder, or with nothing in it, has no records.
    """
    if not StoreFiles(spark, folder).holds_files(f"{folder}/{feed}"):
        return spark.createDataFrame([], struct_type("feed_lines"))
    text = F.col("value")
    alone = ((F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")) == 1)
             & F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "map<string,string>").isNotNull())
    bodies = (F.when(~text.rlike(r"^\s*\["), F.filter(F.split(text, "\n"), lambda x: F.trim(x) != ""))
              .when(alone, F.from_json(text, "array<string>")).otherwise(F.array(text)))
    source = (F.col("batch").cast("long").alias("batch"),
              F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"))
    read = lambda names, **how: spark.read.text(f"{folder}/{feed}", pathGlobFilter=names, **how)
    whole = read("*[^l]", wholetext=True)
    lines = read("*l", lineSep="\n")
    records, sizes = [], []
    if "batch" in whole.columns:
        files = whole.select(*source, F.col("_metadata.file_path").alias("file"), bodies.alias("bodies"))
        records.append(files.select("batch", "fetched_at", "file", F.posexplode("bodies").alias("_pos", "body")))
        sizes.append(files.select("batch", "file", F.size("bodies").cast("long").alias("_size")))
    if "batch" in lines.columns:
        kept = lines.withColumn("fetched_at", source[1])
        found = numbered_lines(kept, "batch", "fetched_at").select(
            source[0], "fetched_at", "file", (F.col("position") - 1).alias("_pos"), F.col("value").alias("body"))
        records.append(found.where(F.trim("body") != ""))
        sizes.append(found.groupBy("batch", "file").agg((F.max("_pos") + 1).alias("_size")))
    before = Window.partitionBy("batch").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = reduce(DataFrame.unionByName, sizes).select(
        "batch", "file", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return reduce(DataFrame.unionByName, records).join(offsets, ["batch", "file"]).select(
        (F.col("_before") + F.col("_pos")).alias("line_id"), F.lit(feed).alias("feed"), "batch", "file",
        "fetched_at", "body")


def apply_order() -> Column:
    """The place of a landed line in the merge: by batch, then by line id."""
    line = F.col("line_id")
    return (F.col("batch") * F.lit(BATCH_LINES) + F.when((line >= 0) & (line < BATCH_LINES), line)
            .otherwise(F.raise_error(F.lit("line id out of range"))))


def typed_records(classified: DataFrame, feed: str, statuses: tuple[str, ...] = ("ok",)) -> DataFrame:
    """Lines of one feed with the given statuses as typed feed records, in the feed table's schema.

    ``seq`` is the place of the line in the merge (``apply_order``). Keys that are absent read as NULL, apart
    from ``auto_update``, which is on unless a record says otherwise.
    """
    schema = struct_type(FEED_NAMES[feed])
    record = StructType([f for f in schema.fields if f.name not in FETCH_COLUMNS])
    ok = classified.where((F.col("feed") == feed) & F.col("status").isin(*statuses))
    parsed = ok.select(apply_order().alias("seq"), "batch", "fetched_at",
                       F.from_json(trimmed_body(F.col("body")), record,
                                   {"allowSingleQuotes": "false"}).alias("r"),
                       F.variant_get(body_object(F.col("body")), "$.auto_update", "variant")
                       .isNull().alias("unsaid"))
    records = parsed.select("seq", "batch", "fetched_at", "r.*", "unsaid")
    if "auto_update" in record.names:
        records = records.withColumn("auto_update", F.col("unsaid") | F.col("auto_update"))
    return records.drop("unsaid").to(schema)
