"""Typed layer: strict projections of the current raw records and the enrichment join."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import casts as C
from skyledger.functions import json as J


@dataclass(frozen=True)
class Field:
    """A typed column read from top-level key ``key``; ``rule`` None keeps the text as is."""

    name: str
    key: str
    rule: C.CastRule | None = None


# Columns of the typed launch table and the payload key each comes from.
LAUNCH_FIELDS = (
    Field("mission_name", "name"),
    Field("flight_number", "flight_number", C.SMALLINT),
    Field("launch_date_utc", "date_utc", C.TIMESTAMP),
    Field("is_success", "success", C.BOOLEAN),
    Field("is_upcoming", "upcoming", C.BOOLEAN),
    Field("rocket_id", "rocket"),
    Field("launchpad_id", "launchpad"),
    Field("details", "details"),
)
ROCKET_FIELDS = (
    Field("rocket_name", "name"),
    Field("country", "country"),
    Field("cost_per_launch", "cost_per_launch", C.INTEGER),
    Field("first_flight_date", "first_flight", C.DATE),
    Field("is_active", "active", C.BOOLEAN),
    Field("success_rate_pct", "success_rate_pct", C.SMALLINT),
)
LAUNCHPAD_FIELDS = (
    Field("launchpad_name", "name"),
    Field("full_name", "full_name"),
    Field("locality", "locality"),
    Field("region", "region"),
    Field("latitude", "latitude", C.DECIMAL_38_18),
    Field("longitude", "longitude", C.DECIMAL_38_18),
    Field("status", "status"),
)


def typed(parsed: Column, f: Field, table: str, strict: bool = True) -> Column:
    raw = J.field(parsed, f.key)
    if f.rule is None:
        return raw.alias(f.name)
    return (C.strict(raw, f.rule, f"{table}.{f.name}") if strict else F.when(f.rule.ok(raw), f.rule.value(raw))).alias(f.name)


def project(raw: DataFrame, key_name: str, fields: tuple[Field, ...], table: str, strict: bool = True) -> DataFrame:
    """One typed row per raw row. A value that breaks its cast rule fails the query, or is NULL if not ``strict``."""
    v = F.col("payload")
    return raw.select(F.col("id").alias(key_name), *[typed(v, f, table, strict) for f in fields])


def launches(raw: DataFrame, strict: bool = True) -> DataFrame:
    return project(raw, "launch_id", LAUNCH_FIELDS, "silver.launches", strict)


def rockets(raw: DataFrame, strict: bool = True) -> DataFrame:
    return project(raw, "rocket_id", ROCKET_FIELDS, "silver.rockets", strict)


def launchpads(raw: DataFrame, strict: bool = True) -> DataFrame:
    return project(raw, "launchpad_id", LAUNCHPAD_FIELDS, "silver.launchpads", strict)


ENRICHED_COLUMNS = (
    "launch_id", "mission_name", "flight_number", "launch_date_utc", "is_success", "is_upcoming", "details",
    "rocket_name", "rocket_id", "launchpad_id", "cost_per_launch", "launchpad_name", "region", "locality",
)


def enrich(launch: DataFrame, rocket: DataFrame, launchpad: DataFrame) -> DataFrame:
    """Every launch with its rocket and launchpad attributes; unmatched keys keep the launch.

    Both joins are many-to-one left joins on exact key equality. The dimensions hold one row per
    rocket or launchpad; adaptive execution broadcasts them when their runtime size is under the
    broadcast threshold and uses a shuffled join otherwise, with skew splitting for a hot key.
    """
    r = rocket.select("rocket_id", "rocket_name", "cost_per_launch")
    p = launchpad.select("launchpad_id", "launchpad_name", "region", "locality")
    return launch.join(r, "rocket_id", "left").join(p, "launchpad_id", "left").select(*ENRICHED_COLUMNS)
