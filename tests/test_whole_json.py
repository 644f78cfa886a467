"""Texts that hold more than one JSON value, and rows without a key or date."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.functions import json as J
from skyledger.operators import graph, sequence
from skyledger.sources import arrays


def test_only_one_whole_value_is_json(spark):
    texts = ['{"id":"a"}{"id":"b"}', '{"id":"a"} x}', "1 x", '{"id":"a"},{"id":"b"}', '{"id":"a"}] [{"id":"b"}', "", '{"id":', None,
             '{"id":"a"},"end of value"', '{"id":"a"},"end of value",null']
    wrong = spark.createDataFrame([(t,) for t in texts], "record string").select(J.element_reason(J.parse("record"), J.is_object("record")))
    assert [r[0] for r in wrong.collect()] == [J.NOT_JSON] * len(texts)
    fine = spark.createDataFrame([(' {"id":"a"}\n',), ("[1]",), ("null",)], "record string").select(J.element_reason(J.parse("record"), J.is_object("record")))
    assert [r[0] for r in fine.collect()] == [None, J.NOT_OBJECT, J.NOT_OBJECT]


def test_array_body_with_trailing_text_fails(spark):
    body = spark.createDataFrame([(1, '[{"id":"a"}][{"id":"b"}]')], "fetch_id long, body string")
    with pytest.raises(Exception, match="not a JSON array"):
        arrays.split_array(body).collect()


def test_rows_without_key_or_date_are_numbered(spark):
    rows = spark.createDataFrame([("r", 1), ("r", None), (None, 2), (None, 3)], "rocket string, day int")
    numbered = sequence.number(rows, "rocket", ["day"], F.col("day"))
    assert sorted((r.rocket or "", r.seq) for r in numbered.collect()) == [("", 0), ("", 1), ("r", 0), ("r", 1)]


def test_a_long_path_is_one_component(spark):
    path = spark.range(600).select(F.format_string("n%03d", "id").alias("src"), F.format_string("n%03d", F.col("id") + 1).alias("dst"))
    got = graph.connected_components(path)
    assert got.select("component", "component_size").distinct().collect() == [("n000", 601)] and got.count() == 601
