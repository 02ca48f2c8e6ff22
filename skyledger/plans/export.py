"""Launches as nested documents, the inverse of flattening, for services that take the feed's shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.json_values import parse_json_value
from skyledger.operators.merge import Store
from skyledger.plans.upserts import read_store
from skyledger.schemas import CORE_ELEMENT
from skyledger.session import fresh_dir

#: Columns that a document has beside the lists made of child rows.
LAUNCH_FLAGS = ("tbd", "net", "success", "upcoming", "auto_update")
CORE_FLAGS = ("gridfins", "legs", "reused", "landing_attempt", "landing_success")


def flag_value(c: Column | str) -> Column:
    """1 and 0 as true and false; anything else as NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == 1, True).when(c == 0, False)


def text_list(c: Column | str) -> Column:
    """The strings of a JSON list in order; other elements are left out, other text gives no strings."""
    value = parse_json_value(F.col(c) if isinstance(c, str) else c)
    items = F.when(F.schema_of_variant(value).startswith("ARRAY"), F.try_variant_get(value, "$", "array<variant>"))
    strings = F.transform(F.filter(items, lambda e: F.schema_of_variant(e) == "STRING"),
                          lambda e: F.variant_get(e, "$", "string"))
    return F.coalesce(strings, F.array().cast("array<string>"))


def launch_documents(store: Store) -> DataFrame:
    """One document per stored launch: feed fields, raw dates, cores in the order of their ids, and the
    ids of its payloads. Every child table is grouped by launch once, so each is shuffled once."""
    core = F.struct(F.col("core_id").alias("core"), "flight",
                    *[flag_value(c).alias(c) for c in CORE_FLAGS], "landing_type", "landpad")
    fields = ("core", "flight", *CORE_FLAGS, "landing_type", "landpad")
    cores = store.launch_cores.select("launch_id", "id", core.alias("core")).groupBy("launch_id").agg(
        F.sort_array(F.collect_list(F.struct("id", "core"))).alias("cores"))
    cores = cores.select("launch_id", F.transform("cores", lambda c: F.struct(
        *[c["core"][f].alias(f) for f in fields])).alias("cores"))
    payloads = (store.payloads.where("id IS NOT NULL AND launch_id IS NOT NULL").groupBy("launch_id")
                .agg(F.sort_array(F.collect_list("id")).alias("payloads")))
    whole = store.launches.join(store.launch_dates.withColumnRenamed("launch_id", "id"), "id", "left") \
        .join(cores.withColumnRenamed("launch_id", "id"), "id", "left") \
        .join(payloads.withColumnRenamed("launch_id", "id"), "id", "left")
    flags = {c: flag_value(c).alias(c) for c in LAUNCH_FLAGS}
    fairings = F.struct(*[flag_value(f"fairings_{c}").alias(c) for c in ("reused", "recovery_attempt", "recovered")],
                        text_list("fairings_ships_json").alias("ships"))
    return whole.select(
        "id", "flight_number", "name", "date_utc", "date_local", "date_precision", "date_unix",
        "static_fire_date_utc", "static_fire_date_unix", flags["tbd"], flags["net"], "window", "rocket",
        flags["success"], "details", fairings.alias("fairings"), F.col("failures_json").alias("failures"),
        F.col("crew_json").alias("crew"), text_list("ships_json").alias("ships"),
        text_list("capsules_json").alias("capsules"), "launchpad", flags["upcoming"], flags["auto_update"],
        F.coalesce("cores", F.array().cast(f"array<{CORE_ELEMENT}>")).alias("cores"),
        F.coalesce("payloads", F.array().cast("array<string>")).alias("payloads"))


def export_launch_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every stored launch as a JSON document, one per line, and return the documents as written."""
    out_dir = out_dir or fresh_dir(spark, "launch-documents")
    documents = launch_documents(read_store(spark, tables_dir))
    documents.write.option("ignoreNullFields", "false").json(out_dir)
    return spark.read.schema(documents.schema).json(out_dir)
