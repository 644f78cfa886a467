"""What the raw table discards: every accepted version of each entity, in feed order.

Inputs are the elements of accepted fetches (``fetch_id, pos, fetched_at, id, payload``), copies included.
Versions of one entity are ordered by ``(fetched_at, fetch_id, pos)``. An entity is sent at most a few times
in each fetch, so its versions fit in one window. Each report first takes the fields it needs, then drops
copies and orders the versions in a single shuffle by id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions import casts as C
from skyledger.functions import json as J
from skyledger.operators.acceptance import distinct_elements
from skyledger.sources.feed import VERSION_ORDER


def _versions() -> WindowSpec:
    return Window.partitionBy("id").orderBy(*VERSION_ORDER)


def _ordered(rows: DataFrame) -> DataFrame:
    """Rows of one entity together and once each; windows over an id then need no further shuffle."""
    return rows.repartition("id").dropDuplicates(["id", *VERSION_ORDER])


def _text(key: str) -> Column:
    return J.field(F.col("payload"), key)


def launch_versions(accepted: DataFrame) -> DataFrame:
    """One row per version: consecutive rows equal as JSON values form one version."""
    rows = _ordered(accepted.select("id", *VERSION_ORDER, "payload", J.digest("payload").alias("_c")))
    starts = rows.select("*", F.lag("_c").over(_versions()).alias("_before")).where(~F.col("_before").eqNullSafe(F.col("_c")))
    after = F.lead("fetched_at").over(_versions())
    return starts.select(
        F.col("id").alias("launch_id"), F.row_number().over(_versions()).alias("version"), F.col("fetched_at").alias("valid_from"),
        after.alias("valid_to"), after.isNull().alias("is_current"),
        F.to_json("payload").alias("payload"), F.col("fetch_id").alias("first_fetch_id"))


def change_feed(accepted: DataFrame, log: DataFrame) -> DataFrame:
    """Insert, update or unchanged for every accepted element, judged against its id's previous one."""
    rows = _ordered(accepted.select("id", *VERSION_ORDER, J.digest("payload").alias("_c")))
    before = F.lag("_c").over(_versions())
    kind = F.when(before.isNull(), "insert").when(before != F.col("_c"), "update").otherwise("unchanged")
    out = rows.select("fetch_id", "pos", F.col("id").alias("launch_id"), "fetched_at", kind.alias("change_type"))
    return out.join(log.select("fetch_id", "run_id"), "fetch_id", "left").select(
        "fetch_id", "pos", "launch_id", "fetched_at", "run_id", "change_type")


def schedule_slips(accepted: DataFrame) -> DataFrame:
    """How often and how far each launch's date moved, over versions with a parseable date."""
    raw = _text("date_utc")
    kept = accepted.select("id", *VERSION_ORDER, F.when(C.TIMESTAMP.ok(raw), C.TIMESTAMP.value(raw)).alias("t"))
    marked = _ordered(kept.where(F.col("t").isNotNull())).withColumn("_before", F.lag("t").over(_versions()))
    order = F.struct(*VERSION_ORDER)
    g = marked.groupBy("id").agg(
        F.count_if(F.col("_before") != F.col("t")).cast("int").alias("n_changes"),
        F.min_by("t", order).alias("first_date_utc"), F.max_by("t", order).alias("last_date_utc"))
    slip = (F.unix_micros("last_date_utc") - F.unix_micros("first_date_utc")).cast("double") / F.lit(86400e6)
    return g.where(F.col("n_changes") > 0).select(
        F.col("id").alias("launch_id"), "n_changes", "first_date_utc", "last_date_utc", slip.alias("net_slip_days"))


def _outcome_text() -> Column:
    return _text("success")


def outcome_report_latency(launches: DataFrame, accepted: DataFrame) -> DataFrame:
    """Time from each completed launch until the feed first reported its outcome."""
    reported = accepted.where(J.is_json_boolean_text(_outcome_text())).groupBy("id").agg(
        F.min("fetched_at").alias("first_reported_at"))
    done = launches.where((F.col("is_upcoming") == F.lit(False)) & F.col("is_success").isNotNull())
    j = done.join(reported, done.launch_id == reported.id, "inner")
    hours = (F.unix_micros("first_reported_at") - F.unix_micros("launch_date_utc")).cast("double") / F.lit(3600e6)
    return j.select("launch_id", "rocket_id", "launch_date_utc", "first_reported_at", hours.alias("latency_hours"))


def outcome_revisions(accepted: DataFrame) -> DataFrame:
    """Launches whose reported outcome changed between true and false across feed versions."""
    t = _outcome_text()
    kept = accepted.select("id", *VERSION_ORDER, (t == "true").alias("v")).where(J.is_json_boolean_text(t))
    marked = _ordered(kept).withColumn("_chg", F.lag("v").over(_versions()) != F.col("v"))
    order = F.struct(*VERSION_ORDER)
    g = marked.groupBy("id").agg(
        F.min_by("v", order).alias("first_value"), F.max_by("v", order).alias("last_value"),
        F.count_if(F.col("_chg")).cast("int").alias("n_changes"),
        F.max_by(F.col("fetched_at"), F.when(F.col("_chg"), order)).alias("last_changed_at"))
    return g.where(F.col("n_changes") > 0).select(
        F.col("id").alias("launch_id"), "first_value", "last_value", "n_changes", "last_changed_at")


def upcoming_to_completed_by_month(accepted: DataFrame) -> DataFrame:
    """Per month, launches the feed moved from upcoming to completed, and how many had an outcome."""
    up = _text("upcoming")
    rows = accepted.select("id", *VERSION_ORDER, (up == "true").alias("_up"), (up == "false").alias("_done"),
                           J.is_json_boolean_text(_outcome_text()).alias("_outcome"))
    # The earliest upcoming version decides, so no order of all versions is needed.
    order = F.struct(*VERSION_ORDER)
    planned = rows.groupBy("id").agg(F.min(F.when(F.col("_up"), order)).alias("_planned")).where("_planned is not null")
    done = rows.where("_done").join(planned, "id").where(order > F.col("_planned"))
    first = done.groupBy("id").agg(F.min_by(F.struct("fetched_at", "_outcome"), order).alias("_c"))
    month = F.trunc(F.to_date("_c.fetched_at"), "month")
    return first.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_completed"), F.count_if(F.col("_c._outcome")).alias("n_with_outcome"))


def key_drift(accepted_by_endpoint: DataFrame) -> DataFrame:
    """Top-level keys per endpoint with first and last sighting, row count and JSON-null count.

    Input has ``endpoint, fetch_id, pos, fetched_at, payload``. Only the keys of each element are kept, with a mark
    for those whose value is null, before copies are dropped.
    """
    entries = F.map_entries(F.variant_get("payload", "$", "map<string,variant>"))
    keys = F.transform(entries, lambda e: F.struct(e["key"].alias("key_name"), F.is_variant_null(e["value"]).alias("empty")))
    rows = accepted_by_endpoint.select("endpoint", "fetch_id", "pos", "fetched_at", keys.alias("keys")).dropDuplicates(["endpoint", "fetch_id", "pos"])
    return rows.select("endpoint", "fetched_at", F.inline("keys")).groupBy("endpoint", "key_name").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_rows"), F.count_if("empty").alias("n_null"))


ROCKET_TRACKED = ("name", "country", "cost_per_launch", "first_flight", "active", "success_rate_pct")


def rocket_versions(accepted: DataFrame) -> DataFrame:
    """Slowly changing history of a rocket's six reported attributes, each compared as text."""
    rows = _ordered(accepted.select("id", *VERSION_ORDER, *[_text(k).alias(k) for k in ROCKET_TRACKED]))
    state = F.struct(*ROCKET_TRACKED)
    starts = rows.withColumn("_before", F.lag(state).over(_versions())).where(F.col("_before").isNull() | ~reduce(
        lambda a, b: a & b, [F.col(f"_before.{k}").eqNullSafe(F.col(k)) for k in ROCKET_TRACKED]))
    return starts.select(
        F.col("id").alias("rocket_id"), F.row_number().over(_versions()).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(_versions()).alias("valid_to"), *ROCKET_TRACKED)


# Typed launch fields checked for cast violations: silver column, payload key and rule.
CAST_CHECKED = (
    ("flight_number", "flight_number", C.SMALLINT),
    ("launch_date_utc", "date_utc", C.TIMESTAMP),
    ("is_success", "success", C.BOOLEAN),
    ("is_upcoming", "upcoming", C.BOOLEAN),
)


def cast_violations(accepted: DataFrame) -> DataFrame:
    """Every accepted launch element whose typed fields would fail the silver casts."""
    fields = [F.struct(F.lit(col).alias("column_name"), _text(key).alias("raw_value"),
                       C.violates(_text(key), rule).alias("bad")) for col, key, rule in CAST_CHECKED]
    rows = distinct_elements(accepted.select(
        "id", *VERSION_ORDER, F.filter(F.array(*fields), lambda f: f["bad"]).alias("fields")).where(F.size("fields") > 0))
    last = accepted.groupBy("id").agg(F.max(F.struct(*VERSION_ORDER)).alias("_last"))
    return rows.join(last, "id").select("*", F.explode("fields").alias("f")).select(
        "fetch_id", "pos", F.col("id").alias("launch_id"), "f.column_name", "f.raw_value",
        (F.struct(*VERSION_ORDER) == F.col("_last")).alias("is_current"))


def duplicate_deliveries(elems: DataFrame) -> DataFrame:
    """Per fetch: stored rows beyond the distinct elements, and ids repeated at several positions."""
    positions = elems.groupBy("fetch_id", "pos").agg(F.count(F.lit(1)).alias("copies"), F.first("id_text").alias("id_text"))
    ids = positions.groupBy("fetch_id", "id_text").agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("positions"))
    out = ids.groupBy("fetch_id").agg((F.sum("copies") - F.sum("positions")).alias("repeated_rows"),
                                      F.count_if(F.col("id_text").isNotNull() & (F.col("positions") > 1)).alias("repeated_ids"))
    return out.where((F.col("repeated_rows") > 0) | (F.col("repeated_ids") > 0))
