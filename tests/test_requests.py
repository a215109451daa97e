"""Parsing the SKU out of request bodies."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kindred.functions.requests import request_sku

# Request bodies below are made up for the test.
CASES = [
    ('{"sku": "SLFI54432219010837"}', "SLFI54432219010837"),
    ('{"sku": "AB\\u0043"}', "ABC"),
    ('  {\n "sku" : " padded ",\n "extra": [1, {"sku": "inner"}]\n}\n', " padded "),
    ('{"sku": "lower-case"}', "lower-case"),
    ('{"sku": 12345}', None),
    ('{"sku": null}', None),
    ('{"item": "X"}', None),
    ('["sku"]', None),
    ("{not json", None),
    ("", None),
    (None, None),
]


def test_request_sku(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(CASES)], "i int, body string")
    got = {r.i: r.sku for r in df.select("i", request_sku(F.col("body")).alias("sku")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(CASES)}


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-5, 5) | st.text(max_size=6),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=4), inner, max_size=3),
    max_leaves=6,
)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.dictionaries(st.sampled_from(["sku", "item", "q"]), json_values, max_size=3), min_size=1, max_size=20))
def test_request_sku_agrees_with_the_json_standard(spark, bodies):
    # Made-up request bodies; the expected SKU comes from Python's json module.
    texts = [json.dumps(b) for b in bodies]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, body string")
    got = {r.i: r.sku for r in df.select("i", request_sku(F.col("body")).alias("sku")).collect()}
    for i, b in enumerate(bodies):
        want = b.get("sku") if isinstance(b.get("sku"), str) else None
        assert got[i] == want, texts[i]


def test_text_after_the_body_makes_it_invalid(spark):
    bodies = ['{"sku":"A"} junk', '{"sku":"A"}}', '{"sku":"A"},{"sku":"B"}', '{"sku":"A"}, 1', ' {"sku": "A"}\n ', '{"sku":"A"}]', '"', ""]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    found = [r["sku"] for r in rows.select("i", request_sku(F.col("body")).alias("sku")).orderBy("i").collect()]
    assert found == [None, None, None, None, "A", None, None, None]
