"""Jobs over landed feed lines: classify them, resolve launch flags, and land usable records."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.merge import Feeds
from skyledger.plans import load
from skyledger.schemas import (FEED_NAMES, REQUIRED_LAUNCH_FIELDS, REQUIRED_ROCKET_FIELDS, SCHEMAS,
                               struct_type)
from skyledger.session import fresh_dir
from skyledger.sources import read_table
from skyledger.sources.landed import (FETCH_COLUMNS, apply_order, auto_update_flags, classify_lines,
                                      numbered_lines, read_json_files, record_fields, typed_records)
from skyledger.sources.store import Version, latest_tables


def parse_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line with its status (ok, bad_json, bad_type, missing_required) and id."""
    lines = read_table(spark, tables_dir, "feed_lines")
    return classify_lines(lines).select("line_id", "feed", "batch", "status", "record_id")


def auto_update_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed launch record's auto_update flag: absent means 1, explicit null stays null."""
    return auto_update_flags(read_table(spark, tables_dir, "feed_lines"))


def land_feed_lines(spark: SparkSession, lines: DataFrame, out_dir: str,
                    usable: tuple[str, ...] = ("ok",)) -> dict[str, int]:
    """Write usable lines as typed records under ``out_dir/<feed table>`` and every other line,
    with its status and body, under ``out_dir/quarantine``. Lines of a feed that is not known have
    the status ``unknown_feed``.

    The classification is persisted first and both outputs are read from it, so every line lands
    in exactly one place. Returns the number of lines written to each output.
    """
    classified_path = f"{out_dir}/_classified"
    known = F.coalesce(F.col("feed").isin(*FEED_NAMES), F.lit(False))
    classify_lines(lines).withColumn("status", F.when(known, F.col("status")).otherwise("unknown_feed")) \
        .write.mode("errorifexists").parquet(classified_path)
    classified = spark.read.parquet(classified_path)
    counts = {}
    quarantine = classified.where(~F.col("status").isin(*usable)).select(
        "line_id", "feed", "batch", "file", "fetched_at", "status", "body")
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    counts["quarantine"] = spark.read.parquet(f"{out_dir}/quarantine").count()
    for feed, table in FEED_NAMES.items():
        typed_records(classified, feed, usable).write.mode("errorifexists").parquet(f"{out_dir}/{table}")
        counts[table] = spark.read.parquet(f"{out_dir}/{table}").count()
    return counts


def _landed_feeds(spark: SparkSession, landed: str) -> Feeds:
    return Feeds(*[spark.read.schema(struct_type(t)).parquet(f"{landed}/{t}") for t in FEED_NAMES.values()])


def load_landed_lines(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the landed lines into the stored tables and say what became of every line: loaded,
    skipped (a payload without its launch) or quarantined, with the reason."""
    store_root = store_root or fresh_dir(spark, "landed-store")
    landed = f"{store_root}/landed-{uuid.uuid4().hex[:12]}"
    land_feed_lines(spark, read_table(spark, tables_dir, "feed_lines"), landed)
    versions = load.run_load_feeds(spark, _landed_feeds(spark, landed), tables_dir, store_root)
    lines = spark.read.parquet(f"{landed}/_classified").select("line_id", "batch", "feed", "status",
                                                               apply_order().alias("seq"))
    paths = [f"{v.tables_dir}/payload_rejects.parquet" for v in versions if v.status == "applied"]
    skipped = (spark.read.parquet(*paths) if paths else spark.createDataFrame([], "seq bigint, reason string"))
    skipped = skipped.groupBy("seq", F.lit("payloads").alias("feed")).agg(
        F.min("reason").alias("skip"))
    usable = F.col("status") == "ok"
    return lines.join(skipped, ["seq", "feed"], "left").select(
        "line_id", "batch", "feed",
        F.when(~usable, "quarantined").when(F.col("skip").isNotNull(), "skipped").otherwise("loaded").alias("outcome"),
        F.when(~usable, F.col("status")).otherwise(F.col("skip")).alias("reason"))


def load_json_files(spark: SparkSession, folder: str, tables_dir: str | None, store_root: str) -> list[Version]:
    """Load the JSON files of all feeds (see ``read_json_files``) into the store.

    Without ``tables_dir`` the store starts empty. A record without a required field rejects its
    batch whole; text that is no record goes to the quarantine."""
    lines = [read_json_files(spark, folder, feed) for feed in FEED_NAMES]
    landed = f"{store_root}/landed-{uuid.uuid4().hex[:12]}"
    land_feed_lines(spark, reduce(DataFrame.unionByName, lines), landed, usable=("ok", "missing_required"))
    return load.run_load_feeds(spark, _landed_feeds(spark, landed), tables_dir, store_root)


def first_load(spark: SparkSession, folder: str, store_root: str) -> DataFrame:
    """Fill an empty store from JSON files, any feed of which may be absent, and say what it holds of
    each launch."""
    load_json_files(spark, folder, None, store_root)
    return launch_contents(spark, latest_tables(spark, store_root))


def read_launch_dump(spark: SparkSession, path: str) -> DataFrame:
    """One large JSON Lines file of launches as typed rows, with ``position`` for the order of the file."""
    record = StructType(record_fields("launches"))
    lines = numbered_lines(spark.read.text(path, lineSep="\n"))
    rows = lines.select("position", F.from_json("value", record, {"allowSingleQuotes": "false"}).alias("r"))
    return rows.select("position", "r.id", "r.flight_number", "r.name", "r.date_utc", "r.date_unix", "r.details",
                       "r.success", "r.upcoming",
                       F.coalesce(F.array_size("r.cores"), F.lit(0)).cast("long").alias("cores"))


def launch_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per launch: what the registry holds of it, with its number of core and payload rows."""
    launches = read_table(spark, tables_dir, "launches").select(
        "id", "name", "flight_number", "year", "auto_update")
    return load.with_child_counts(spark, tables_dir, launches)


# DuckDB statements of the same classification, generated from the feed schemas.

_JSON_KINDS = {"BIGINT": ("BIGINT", "UBIGINT"), "DOUBLE": ("BIGINT", "UBIGINT", "DOUBLE"),
               "BOOLEAN": ("BOOLEAN",), "STRING": ("VARCHAR",), "ARRAY": ("ARRAY",),
               "STRUCT": ("OBJECT",)}


def _record_field_kinds(table: str) -> list[tuple[str, str]]:
    """(field, type family) of a feed table's record fields, split at top-level commas."""
    fields, depth, cur = [], 0, ""
    for ch in SCHEMAS[table] + ",":
        depth += ch in "<("
        depth -= ch in ">)"
        if ch == "," and depth == 0:
            name, typ = cur.strip().split(" ", 1)
            fields.append((name.strip("`"), typ.strip().split("<")[0].split("(")[0].upper()))
            cur = ""
        else:
            cur += ch
    return [(n, t) for n, t in fields if n not in FETCH_COLUMNS]


def _wrong_kind_sql(feed: str) -> str:
    checks = []
    for name, family in _record_field_kinds(FEED_NAMES[feed]):
        kinds = ", ".join(f"'{k}'" for k in _JSON_KINDS[family])
        checks.append(f"coalesce(json_type(j, '$.{name}') NOT IN ('NULL', {kinds}), false)")
    return " OR ".join(checks)


def _missing_sql(feed: str) -> str:
    required = {"launches": REQUIRED_LAUNCH_FIELDS, "rockets": REQUIRED_ROCKET_FIELDS}.get(feed, ())
    checks = [f"coalesce(json_type(j, '$.{name}'), 'NULL') = 'NULL'" for name in required]
    return " OR ".join(checks) or "false"


_TRIMMED_LINES = """
lines AS (
  SELECT *, trim(body, ' ' || chr(9) || chr(10)) AS t FROM feed_lines
), checked AS (
  SELECT *, coalesce(json_valid(t), false) AS is_json FROM lines
), objects AS (
  SELECT *, CASE WHEN is_json AND json_type(CASE WHEN is_json THEN t END) = 'OBJECT' THEN t END AS j
  FROM checked
)"""

PARSE_FEED_LINES_SQL = f"""
WITH {_TRIMMED_LINES}
SELECT line_id, feed, batch,
       CASE WHEN j IS NULL THEN 'bad_json'
{chr(10).join(f"            WHEN feed = '{f}' AND ({_wrong_kind_sql(f)}) THEN 'bad_type'" for f in FEED_NAMES)}
{chr(10).join(f"            WHEN feed = '{f}' AND ({_missing_sql(f)}) THEN 'missing_required'" for f in FEED_NAMES)}
            ELSE 'ok' END AS status,
       CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN j ->> '$.id' END AS record_id
FROM objects
"""

AUTO_UPDATE_DEFAULTS_SQL = f"""
WITH {_TRIMMED_LINES}
SELECT line_id,
       CASE WHEN json_type(j, '$.auto_update') IS NULL THEN 1
            WHEN json_type(j, '$.auto_update') = 'BOOLEAN'
                 THEN CASE WHEN j ->> '$.auto_update' = 'true' THEN 1 ELSE 0 END
       END AS auto_update
FROM objects WHERE feed = 'launches' AND j IS NOT NULL
"""

STREAM_FEED_LINES_QUARANTINE_SQL = f"""
SELECT p.line_id, p.feed, p.batch, l.file, p.status
FROM ({PARSE_FEED_LINES_SQL}) AS p JOIN feed_lines AS l ON l.line_id = p.line_id
WHERE p.status <> 'ok'
"""
