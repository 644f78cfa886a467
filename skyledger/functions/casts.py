"""Strict casts from field text to typed columns.

Spark's own casts are lenient in places (``'2006-03'`` becomes a date, ``'40000'`` a timestamp in
year 40000, ``'t'`` a boolean), so each rule pairs a pattern the text must match with ``try_cast``.
:func:`strict` turns a failed rule into a query error, :func:`violates` into a flag, and both share
one rule so the report of bad values and the build that rejects them cannot disagree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^\s*[+-]?[0-9]+\s*$"
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# ISO-8601 date-time with an optional fraction and an optional zone designator.
_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"


@dataclass(frozen=True)
class CastRule:
    """A target type and the pattern its source text must match."""

    sql_type: str
    pattern: str | None

    def value(self, raw: Column) -> Column:
        if self.sql_type == "boolean":
            return F.when(raw == "true", F.lit(True)).when(raw == "false", F.lit(False))
        return raw.try_cast(self.sql_type)

    def ok(self, raw: Column) -> Column:
        """True when non-null text casts under the rule."""
        if self.sql_type == "boolean":
            return raw.isin("true", "false")
        return F.regexp_like(raw, F.lit(self.pattern)) & self.value(raw).isNotNull()


SMALLINT = CastRule("smallint", _INTEGER)
INTEGER = CastRule("int", _INTEGER)
DECIMAL_38_18 = CastRule("decimal(38,18)", _DECIMAL)
BOOLEAN = CastRule("boolean", None)
DATE = CastRule("date", _DATE)
TIMESTAMP = CastRule("timestamp", _INSTANT)


def violates(raw: Column, rule: CastRule) -> Column:
    """True when ``raw`` is non-null text that the rule rejects."""
    return raw.isNotNull() & ~rule.ok(raw)


def strict(raw: Column, rule: CastRule, label: str) -> Column:
    """Cast ``raw`` under ``rule``; NULL stays NULL and rejected text fails the query."""
    message = F.concat(F.lit(f"cannot cast {label} to {rule.sql_type}: "), raw)
    return F.when(raw.isNull(), F.lit(None)).when(rule.ok(raw), rule.value(raw)).otherwise(F.raise_error(message))
