"""JSON access on feed elements, as native Column expressions.

Records are parsed once into Spark's variant type. Fields are read by top-level key: an absent key or
a JSON null gives NULL, a string gives its text and any other value its compact JSON text, which is
how the typed tables receive them before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons an element is set aside, in the order they are tested.
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
MISSING_ID = "missing_id"
BAD_ID = "bad_id"
ID_TOO_LONG = "id_too_long"

# Longest id the raw tables accept, in code points.
MAX_ID_LENGTH = 50

# Variant parsing accepts text after the first complete value. A text is therefore parsed as the first
# item of an array that ends with this mark, which is the second and last item only if the text is one value.
_END = "end of value"
_OPENS_OBJECT = r"^[ \t\n\r]*\{"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: str | Column) -> Column:
    """Parse JSON text into a variant; NULL when the text is not exactly one JSON value."""
    items = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{_END}"]')))
    whole = (F.variant_get(items, "$[1]", "string") == _END) & F.variant_get(items, "$[2]", "variant").isNull()
    return F.when(whole, F.variant_get(items, "$[0]", "variant"))


def is_object(text: str | Column) -> Column:
    """True when valid JSON text holds an object (its first token is ``{``)."""
    return F.regexp_like(_col(text), F.lit(_OPENS_OBJECT))


def field(parsed: Column, key: str, as_type: str = "string") -> Column:
    """Top-level ``key`` of a parsed object; NULL when absent or JSON null."""
    return F.variant_get(parsed, f"$.{key}", as_type)


def field_variant(parsed: Column, key: str) -> Column:
    return F.variant_get(parsed, f"$.{key}", "variant")


def is_json_string(value: Column) -> Column:
    """True when a variant value is a JSON string."""
    return F.schema_of_variant(value) == F.lit("STRING")


def string_field(parsed: Column, key: str) -> Column:
    """Top-level ``key`` of a parsed object when its value is a JSON string, else NULL."""
    return F.when(is_json_string(field_variant(parsed, key)), field(parsed, key))


def element_reason(parsed: Column, an_object: Column) -> Column:
    """Why a feed element is invalid, or NULL when it is a JSON object with a usable string id.

    ``parsed`` is the element as a variant and ``an_object`` tells whether it is an object. A blank id is valid; an
    id longer than :data:`MAX_ID_LENGTH` code points is not.
    """
    v = parsed
    id_value = field_variant(v, "id")
    return (
        F.when(v.isNull(), F.lit(NOT_JSON))
        .when(~an_object, F.lit(NOT_OBJECT))
        .when(id_value.isNull() | F.is_variant_null(id_value), F.lit(MISSING_ID))
        .when(~is_json_string(id_value), F.lit(BAD_ID))
        .when(F.char_length(F.variant_get(id_value, "$", "string")) > MAX_ID_LENGTH, F.lit(ID_TOO_LONG))
    )


def is_object_value(parsed: Column) -> Column:
    """True when a variant holds a JSON object."""
    return F.schema_of_variant(parsed).startswith("OBJECT")


def digest(parsed: str | Column) -> Column:
    """SHA-256 of a variant's compact JSON with sorted keys: equal for equal JSON values."""
    return F.sha2(F.to_json(_col(parsed)), 256)


def is_json_boolean_text(raw: Column) -> Column:
    """True when a field's text is ``true`` or ``false`` (a JSON boolean or such a string)."""
    return raw.isin("true", "false")
