"""Outcome counts, rates and group keys used by every summary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def completed(col: str = "is_upcoming") -> Column:
    """Completed launches: ``is_upcoming`` is false; true and NULL are both excluded."""
    return F.col(col) == F.lit(False)


def successes(col: str = "is_success") -> Column:
    """Count of rows whose outcome is true; 0 when none (never NULL)."""
    return F.count_if(F.col(col) == F.lit(True))


def failures(col: str = "is_success") -> Column:
    """Count of explicit failures; a NULL outcome is neither a success nor a failure."""
    return F.count_if(F.col(col) == F.lit(False))


def round_half_even_2(x: Column) -> Column:
    """Round a double to 2 decimals, ties to even on the scaled value: ``rint(x * 100) / 100``."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` in double precision, rounded as :func:`round_half_even_2`.

    Division comes first, in double, so the result matches the float arithmetic of the reports.
    """
    return round_half_even_2(part.cast("double") / whole.cast("double") * F.lit(100.0))


def present(col: str) -> Column:
    """A text key that is neither NULL nor the empty string."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def or_empty(col: str | Column) -> Column:
    """A nullable text key with NULL replaced by ``''``, so NULL keys form one group."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))


def utc_year(col: str = "launch_date_utc") -> Column:
    return F.year(F.col(col)).cast("int")


def utc_month(col: str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(F.to_date(F.col(col)), "month")
