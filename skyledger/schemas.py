"""Schemas of the stored tables and of the three feeds, with their keys and rules.

Stored tables keep flags as 0/1 integers and lists as JSON text, which is also the shape a
flattened feed record takes. Feeds keep booleans, structs and arrays as they arrived, plus the
``seq`` (apply order), ``batch`` and ``fetched_at`` of each record.
"""

from __future__ import annotations

import functools

from pyspark.sql.types import StructType

LAUNCHES = (
    "id STRING, flight_number BIGINT, name STRING, year INT, month INT, day INT, date_unix BIGINT, "
    "date_key STRING, tbd INT, net INT, `window` BIGINT, rocket STRING, success INT, details STRING, "
    "fairings_reused INT, fairings_recovery_attempt INT, fairings_recovered INT, "
    "fairings_ships_json STRING, failures_json STRING, crew_json STRING, ships_json STRING, "
    "capsules_json STRING, launchpad STRING, upcoming INT, auto_update INT")

LAUNCH_DATES = (
    "launch_id STRING, date_utc STRING, date_local STRING, date_precision STRING, "
    "static_fire_date_utc STRING, static_fire_date_unix BIGINT")

LAUNCH_CORES = (
    "id BIGINT, launch_id STRING, core_id STRING, flight BIGINT, gridfins INT, legs INT, reused INT, "
    "landing_attempt INT, landing_success INT, landing_type STRING, landpad STRING")

ROCKETS = (
    "id STRING, name STRING, type STRING, active INT, stages BIGINT, boosters BIGINT, "
    "cost_per_launch BIGINT, success_rate_pct DOUBLE, first_flight STRING, country STRING, "
    "company STRING, height_meters DOUBLE, diameter_meters DOUBLE, mass_kg DOUBLE, description STRING")

PAYLOADS = (
    "id STRING, name STRING, type STRING, reused INT, launch_id STRING, customers_json STRING, "
    "manufacturers_json STRING, nationalities_json STRING, norad_ids_json STRING, mass_kg DOUBLE, "
    "mass_lbs DOUBLE, orbit STRING, reference_system STRING, regime STRING, apoapsis_km DOUBLE, "
    "periapsis_km DOUBLE, inclination_deg DOUBLE, lifespan_years DOUBLE, dragon_json STRING")

ROCKET_FEED = (
    "seq BIGINT, batch BIGINT, fetched_at TIMESTAMP_NTZ, id STRING, name STRING, type STRING, "
    "active BOOLEAN, stages BIGINT, boosters BIGINT, cost_per_launch BIGINT, success_rate_pct DOUBLE, "
    "first_flight STRING, country STRING, company STRING, "
    "height STRUCT<meters: DOUBLE, feet: DOUBLE>, diameter STRUCT<meters: DOUBLE, feet: DOUBLE>, "
    "mass STRUCT<kg: DOUBLE, lb: DOUBLE>, description STRING")

CORE_ELEMENT = ("STRUCT<core: STRING, flight: BIGINT, gridfins: BOOLEAN, legs: BOOLEAN, "
                "reused: BOOLEAN, landing_attempt: BOOLEAN, landing_success: BOOLEAN, "
                "landing_type: STRING, landpad: STRING>")

LAUNCH_FEED = (
    "seq BIGINT, batch BIGINT, fetched_at TIMESTAMP_NTZ, id STRING, flight_number BIGINT, name STRING, "
    "date_utc STRING, date_local STRING, date_precision STRING, date_unix BIGINT, "
    "static_fire_date_utc STRING, static_fire_date_unix BIGINT, tbd BOOLEAN, net BOOLEAN, "
    "`window` BIGINT, rocket STRING, success BOOLEAN, details STRING, "
    "fairings STRUCT<reused: BOOLEAN, recovery_attempt: BOOLEAN, recovered: BOOLEAN, ships: ARRAY<STRING>>, "
    "failures STRING, crew STRING, ships ARRAY<STRING>, capsules ARRAY<STRING>, launchpad STRING, "
    f"upcoming BOOLEAN, auto_update BOOLEAN, cores ARRAY<{CORE_ELEMENT}>")

PAYLOAD_FEED = (
    "seq BIGINT, batch BIGINT, fetched_at TIMESTAMP_NTZ, id STRING, name STRING, type STRING, "
    "reused BOOLEAN, launch STRING, customers ARRAY<STRING>, manufacturers ARRAY<STRING>, "
    "nationalities ARRAY<STRING>, norad_ids STRING, mass_kg DOUBLE, mass_lbs DOUBLE, orbit STRING, "
    "reference_system STRING, regime STRING, apoapsis_km DOUBLE, periapsis_km DOUBLE, "
    "inclination_deg DOUBLE, lifespan_years DOUBLE, dragon STRING")

FEED_LINES = (
    "line_id BIGINT, feed STRING, batch BIGINT, file STRING, fetched_at TIMESTAMP_NTZ, body STRING")

SCHEMAS: dict[str, str] = {
    "launches": LAUNCHES,
    "launch_dates": LAUNCH_DATES,
    "launch_cores": LAUNCH_CORES,
    "rockets": ROCKETS,
    "payloads": PAYLOADS,
    "rocket_feed": ROCKET_FEED,
    "launch_feed": LAUNCH_FEED,
    "payload_feed": PAYLOAD_FEED,
    "feed_lines": FEED_LINES,
}



@functools.cache
def struct_type(name: str) -> StructType:
    """The declared schema of a table as a ``StructType`` (needs an active session to parse)."""
    return StructType.fromDDL(SCHEMAS[name])


STORED_TABLES = ("launches", "launch_dates", "launch_cores", "rockets", "payloads")
FEED_TABLES = ("rocket_feed", "launch_feed", "payload_feed")

# Which feed table lands under which feed name in the landed lines.
FEED_NAMES = {"rockets": "rocket_feed", "launches": "launch_feed", "payloads": "payload_feed"}

# Fields a record must carry for its batch to be loadable (the stored tables' NOT NULL columns).
REQUIRED_LAUNCH_FIELDS = ("id", "name", "flight_number", "upcoming")
REQUIRED_ROCKET_FIELDS = ("name",)

# The 0/1 flag columns of the stored tables, in schema order.
FLAG_COLUMNS = {
    "launches": ("tbd", "net", "success", "fairings_reused", "fairings_recovery_attempt",
                 "fairings_recovered", "upcoming", "auto_update"),
    "launch_cores": ("gridfins", "legs", "reused", "landing_attempt", "landing_success"),
    "rockets": ("active",),
    "payloads": ("reused",),
}

# Flag columns that may not hold NULL.
REQUIRED_FLAGS = {("launches", "upcoming")}
