"""Element validity and strict casts on made-up values, one rule per row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.functions import casts as C
from skyledger.functions import json as J
from skyledger.operators import acceptance

# Made-up feed elements and the reason each must be set aside for (None: valid).
ELEMENTS = [
    ('{"id": "a1", "name": "x"}', None),
    ('{"id": ""}', None),
    ('{"id": "' + "x" * 50 + '"}', None),
    ('{"id": "' + "x" * 51 + '"}', "id_too_long"),
    ('{"id": "' + "\U0001F680" * 50 + '"}', None),
    ('{"id": "a", "id": "b"}', None),
    ('{"id": 12}', "bad_id"),
    ('{"id": ["a"]}', "bad_id"),
    ('{"id": null}', "missing_id"),
    ('{"name": "no id"}', "missing_id"),
    ('[{"id": "a"}]', "not_object"),
    ('"a string"', "not_object"),
    ("null", "not_object"),
    ('{"id": "a", "name": "trunc', "not_json"),
    ('{"id": "a"', "not_json"),
    ("{'id': 'a'}", "not_json"),
    ("", "not_json"),
]


def test_element_reasons(spark):
    rows = [(1, i, None, text) for i, (text, _) in enumerate(ELEMENTS)]
    df = spark.createDataFrame(rows, "fetch_id long, pos int, fetched_at timestamp, record string")
    got = {r.pos: r.reason for r in acceptance.elements(df).collect()}
    assert got == {i: why for i, (_, why) in enumerate(ELEMENTS)}


def test_last_duplicate_key_wins(spark):
    df = spark.createDataFrame([('{"id": "a", "id": "b"}',)], "record string")
    assert df.select(J.field(J.parse("record"), "id")).first()[0] == "b"


# Made-up field texts: (rule, text, accepted?)
CASTS = [
    (C.SMALLINT, "32767", True), (C.SMALLINT, "-32768", True), (C.SMALLINT, "32768", False),
    (C.SMALLINT, "1.5", False), (C.SMALLINT, "", False), (C.SMALLINT, "40000", False), (C.SMALLINT, " 12 ", True),
    (C.INTEGER, "3000000000", False), (C.INTEGER, "7000000", True),
    (C.BOOLEAN, "true", True), (C.BOOLEAN, "false", True), (C.BOOLEAN, "True", False), (C.BOOLEAN, "2", False),
    (C.BOOLEAN, "maybe", False), (C.BOOLEAN, "t", False),
    (C.TIMESTAMP, "2024-01-11T19:32:00.000Z", True), (C.TIMESTAMP, "2020-12-31T23:30:00-05:00", True),
    (C.TIMESTAMP, "2024-01-11T19:32:00Z", True), (C.TIMESTAMP, "TBD", False), (C.TIMESTAMP, "40000", False),
    (C.TIMESTAMP, "2024-02-30T00:00:00Z", False), (C.TIMESTAMP, "soon", False),
    (C.DATE, "2006-03-24", True), (C.DATE, "2006-03", False), (C.DATE, "2006", False), (C.DATE, "2006-02-30", False),
    (C.DECIMAL_38_18, "28.1234567", True), (C.DECIMAL_38_18, "-80.654321", True), (C.DECIMAL_38_18, "1e-5", True),
    (C.DECIMAL_38_18, "NaN", False), (C.DECIMAL_38_18, "north", False),
]


@pytest.mark.parametrize("rule,text,ok", CASTS)
def test_cast_rules(spark, rule, text, ok):
    df = spark.createDataFrame([(text,)], "raw string")
    assert df.select(C.violates(F.col("raw"), rule)).first()[0] is (not ok)
    strict = df.select(C.strict(F.col("raw"), rule, "field").alias("v"))
    if ok:
        strict.collect()
    else:
        with pytest.raises(Exception, match="cannot cast"):
            strict.collect()


def test_offsets_are_honoured_and_nulls_stay_null(spark):
    df = spark.createDataFrame([("2020-12-31T23:30:00-05:00",), (None,)], "raw string")
    got = [r[0] for r in df.select(F.year(C.strict(F.col("raw"), C.TIMESTAMP, "t"))).collect()]
    assert got == [2021, None]


def test_decimal_keeps_written_digits(spark):
    df = spark.createDataFrame([("41.97443142289",), ("-44.152255139",)], "raw string")
    got = [str(r[0]) for r in df.select(C.strict(F.col("raw"), C.DECIMAL_38_18, "d")).collect()]
    assert got == ["41.974431422890000000", "-44.152255139000000000"]
