"""Turn nested feed records into flat stored-shape rows.

Every function keeps the record's ``seq`` (and ``batch`` when asked) so that rows can be applied in
feed order later. Flags become 1 / 0 / NULL, nested measures are lifted, lists become JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import date_parts, flag, json_list_text, json_text_or

LAUNCH_COLUMNS = ("id", "flight_number", "name", "year", "month", "day", "date_unix", "date_key",
                  "tbd", "net", "window", "rocket", "success", "details", "fairings_reused",
                  "fairings_recovery_attempt", "fairings_recovered", "fairings_ships_json",
                  "failures_json", "crew_json", "ships_json", "capsules_json", "launchpad",
                  "upcoming", "auto_update")

ROCKET_COLUMNS = ("id", "name", "type", "active", "stages", "boosters", "cost_per_launch",
                  "success_rate_pct", "first_flight", "country", "company", "height_meters",
                  "diameter_meters", "mass_kg", "description")

PAYLOAD_COLUMNS = ("id", "name", "type", "reused", "launch_id", "customers_json",
                   "manufacturers_json", "nationalities_json", "norad_ids_json", "mass_kg",
                   "mass_lbs", "orbit", "reference_system", "regime", "apoapsis_km", "periapsis_km",
                   "inclination_deg", "lifespan_years", "dragon_json")

DATE_COLUMNS = ("launch_id", "date_utc", "date_local", "date_precision", "static_fire_date_utc",
                "static_fire_date_unix")

CORE_COLUMNS = ("launch_id", "core_pos", "core_id", "flight", "gridfins", "legs", "reused",
                "landing_attempt", "landing_success", "landing_type", "landpad")


def _order_cols(keep: tuple[str, ...]) -> list:
    return [F.col(c) for c in keep]


def flatten_rockets(feed: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One stored-shape rocket row per rocket feed record."""
    return feed.select(
        *_order_cols(keep), "id", "name", "type", flag("active").alias("active"), "stages",
        "boosters", "cost_per_launch", "success_rate_pct", "first_flight", "country", "company",
        F.col("height.meters").alias("height_meters"),
        F.col("diameter.meters").alias("diameter_meters"),
        F.col("mass.kg").alias("mass_kg"), "description")


def flatten_launches(feed: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One stored-shape launch row per launch feed record, with date parts and JSON list text."""
    year, month, day = date_parts(F.col("date_utc"), F.col("date_precision"))
    return feed.select(
        *_order_cols(keep), "id", "flight_number", "name",
        year.alias("year"), month.alias("month"), day.alias("day"), "date_unix",
        F.col("id").alias("date_key"), flag("tbd").alias("tbd"), flag("net").alias("net"),
        "window", "rocket", flag("success").alias("success"), "details",
        flag(F.col("fairings.reused")).alias("fairings_reused"),
        flag(F.col("fairings.recovery_attempt")).alias("fairings_recovery_attempt"),
        flag(F.col("fairings.recovered")).alias("fairings_recovered"),
        json_list_text(F.col("fairings.ships")).alias("fairings_ships_json"),
        json_text_or("failures", "[]").alias("failures_json"),
        json_text_or("crew", "[]").alias("crew_json"),
        json_list_text("ships").alias("ships_json"),
        json_list_text("capsules").alias("capsules_json"),
        "launchpad", flag("upcoming").alias("upcoming"), flag("auto_update").alias("auto_update"))


def split_launch_dates(feed: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The raw date fields of each launch record, unparsed, keyed by launch id."""
    return feed.select(*_order_cols(keep), F.col("id").alias("launch_id"), "date_utc",
                       "date_local", "date_precision", "static_fire_date_utc",
                       "static_fire_date_unix")


def explode_cores(feed: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per element of each launch record's ``cores``.

    A null element gives a row with only the keys and position set; a null or empty list gives
    no rows; repeated elements give repeated rows.
    """
    exploded = feed.select(*_order_cols(keep), F.col("id").alias("launch_id"),
                           F.posexplode("cores").alias("core_pos", "c"))
    return exploded.select(
        *_order_cols(keep), "launch_id", F.col("core_pos").cast("int").alias("core_pos"),
        F.col("c.core").alias("core_id"), F.col("c.flight").alias("flight"),
        flag(F.col("c.gridfins")).alias("gridfins"), flag(F.col("c.legs")).alias("legs"),
        flag(F.col("c.reused")).alias("reused"),
        flag(F.col("c.landing_attempt")).alias("landing_attempt"),
        flag(F.col("c.landing_success")).alias("landing_success"),
        F.col("c.landing_type").alias("landing_type"), F.col("c.landpad").alias("landpad"))


def flatten_payloads(feed: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One stored-shape payload row per payload feed record; ``launch`` becomes ``launch_id``."""
    return feed.select(
        *_order_cols(keep), "id", "name", "type", flag("reused").alias("reused"),
        F.col("launch").alias("launch_id"),
        json_list_text("customers").alias("customers_json"),
        json_list_text("manufacturers").alias("manufacturers_json"),
        json_list_text("nationalities").alias("nationalities_json"),
        json_text_or("norad_ids", "[]").alias("norad_ids_json"),
        "mass_kg", "mass_lbs", "orbit", "reference_system", "regime", "apoapsis_km",
        "periapsis_km", "inclination_deg", "lifespan_years",
        json_text_or("dragon", "{}").alias("dragon_json"))
