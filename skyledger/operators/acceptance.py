"""Validation of feed elements and acceptance of whole fetches.

An element is valid when it is a JSON object whose ``id`` is a string of at most 50 code points.
A fetch (one HTTP response) is accepted only when every one of its elements is valid; otherwise it
is rejected whole and contributes nothing to the raw tables.

Elements are parsed and judged where they are read. Fetches are then judged by their identifiers
alone, so no payload is shuffled to find out whether it counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import json as J

# Rejected fetches are broadcast up to this number, which takes a few megabytes.
BROADCAST_FETCHES = 500_000
# Ids of elements are longer, so fewer of them are.
BROADCAST_IDS = 100_000


def elements(rows: DataFrame) -> DataFrame:
    """Each stored row with its parsed payload, in place.

    Input: ``fetch_id, pos, fetched_at, record`` (copies allowed). Output: ``fetch_id, pos, fetched_at``, ``payload``
    (the record as a variant, NULL when it is not JSON), ``reason`` (NULL when valid), ``id`` (the id text of a valid
    element), ``id_text`` (the string id of any object, over-long ones included) and ``record`` (the stored text of an
    invalid element only).
    """
    parsed = rows.select("fetch_id", "pos", "fetched_at", "record", J.parse("record").alias("payload"))
    judged = parsed.select("*", J.element_reason(F.col("payload"), J.is_object("record")).alias("reason"),
                           F.when(J.is_object("record"), J.string_field(F.col("payload"), "id")).alias("id_text"))
    valid = F.col("reason").isNull()
    return judged.select("fetch_id", "pos", "fetched_at", "payload", "reason", F.when(valid, F.col("id_text")).alias("id"),
                         "id_text", F.when(~valid, F.col("record")).alias("record"))


def distinct_elements(elems: DataFrame) -> DataFrame:
    """One row per element: rows equal in fetch and position are copies of a page saved twice."""
    return elems.dropDuplicates(["fetch_id", "pos"])


def fetch_stats(elems: DataFrame) -> DataFrame:
    """Per fetch: stored rows (copies included) and invalid stored rows."""
    return elems.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("reason").isNotNull()).alias("n_invalid"))


def rejected_fetches(elems: DataFrame) -> DataFrame:
    """The fetches with an invalid element."""
    return elems.where(F.col("reason").isNotNull()).select("fetch_id").distinct()


def accepted(elems: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Elements of accepted fetches only, copies included (a rejected fetch contributes nothing).

    ``elems`` must be stored: the rejected fetches are counted first, which reads two narrow columns, and broadcast if
    they are few. The accepted payloads then stay where they are. Callers that run several plans on the result pass
    ``rejected``, their stored :func:`rejected_fetches`, so that not every plan looks for them again.
    """
    rejected = rejected_fetches(elems) if rejected is None else rejected
    count = rejected.limit(BROADCAST_FETCHES + 1).count()
    if count == 0:
        return elems
    return elems.join(F.broadcast(rejected) if count <= BROADCAST_FETCHES else rejected, "fetch_id", "left_anti")


def classify_fetches(log: DataFrame, stats_by_endpoint: DataFrame) -> DataFrame:
    """Status of every logged request: failed, rejected, empty or accepted.

    ``stats_by_endpoint`` has ``endpoint, fetch_id, n_rows, n_invalid``; a fetch is matched with
    the element table named by its endpoint.
    """
    joined = log.join(stats_by_endpoint, ["fetch_id", "endpoint"], "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    n_invalid = F.coalesce(F.col("n_invalid"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("failed"))
        .when(n_invalid > 0, F.lit("rejected"))
        .when(n_rows == 0, F.lit("empty"))
        .otherwise(F.lit("accepted"))
    )
    return joined.select(
        "fetch_id",
        "endpoint",
        "run_id",
        "fetched_at",
        F.col("http_status").cast("int").alias("http_status"),
        n_rows.alias("n_rows"),
        n_invalid.alias("n_invalid"),
        status.alias("status"),
    )


def quarantine(elems: DataFrame) -> DataFrame:
    """Invalid elements with the first reason that applies and their stored text."""
    return distinct_elements(elems.where(F.col("reason").isNotNull()).select("fetch_id", "pos", "reason", "record"))


def to_refetch(elems: DataFrame, accepted_elems: DataFrame) -> DataFrame:
    """Ids whose newest valid element was lost with its rejected fetch: ``id, state, fetch_id, pos, fetched_at``.

    ``state`` is ``missing`` when no accepted fetch has the id, and ``outdated`` when the accepted version is older and
    differs. Only ids with a lost element are looked up among the accepted ones.
    """
    place = F.struct("fetched_at", "fetch_id", "pos")
    newest = F.max_by(F.struct(place.alias("place"), "payload"), place)
    rejected = elems.where(F.col("reason").isNotNull()).select("fetch_id").distinct()
    lost = elems.where(F.col("reason").isNull()).join(rejected, "fetch_id", "left_semi").groupBy("id").agg(newest.alias("lost"))
    held = accepted_elems.join(lost.select("id"), "id", "left_semi").groupBy("id").agg(newest.alias("held"))
    behind = (F.col("held.place") < F.col("lost.place")) & (J.digest(F.col("held.payload")) != J.digest(F.col("lost.payload")))
    state = F.when(F.col("held").isNull(), "missing").when(behind, "outdated")
    return lost.join(held, "id", "left").select("id", state.alias("state"), "lost.place.fetch_id", "lost.place.pos", "lost.place.fetched_at").where(
        "state is not null")
