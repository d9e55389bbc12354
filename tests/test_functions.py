"""JSON reading and cast rules on small hand-built values (made up for the test)."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from rinkflow.functions import json as J


def one(spark, expr, text):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(expr(F.col("t")).alias("v")).collect()[0]["v"]


def test_integer_text_casts(spark):
    assert one(spark, J.to_int, " 12 ") == 12
    assert one(spark, J.to_int, None) is None
    for bad in ["1.5", "true", "abc"]:
        with pytest.raises(Exception):
            one(spark, J.to_int, bad)


def test_boolean_spellings(spark):
    for text, value in [("true", True), (" T ", True), ("yes", True), ("ON", True), ("1", True),
                        ("false", False), ("f", False), ("No", False), ("off", False), ("0", False)]:
        assert one(spark, J.to_bool, text) is value
    assert one(spark, J.to_bool, None) is None
    with pytest.raises(Exception):
        one(spark, J.to_bool, "maybe")


def test_timestamp_offset_dropped_not_shifted(spark):
    v = one(spark, J.to_timestamp_ntz, "2024-10-28T03:30:00+02:00")
    assert (v.hour, v.minute, v.day) == (3, 30, 28)
    with pytest.raises(Exception):
        one(spark, J.to_timestamp_ntz, "not a time")


def test_text_of_values_and_repeated_keys(spark):
    doc = '{"a": 20242025, "b": true, "c": null, "d": {"x": 1}, "e": "s", "k": 1, "k": 2}'
    df = spark.createDataFrame([(doc,)], "t string").select(J.parse_document("t").alias("d"))
    r = df.select(
        J.text("d", "$.a").alias("a"), J.text("d", "$.b").alias("b"), J.text("d", "$.c").alias("c"),
        J.text("d", "$.d").alias("d"), J.text("d", "$.e").alias("e"), J.text("d", "$.k").alias("k"),
        J.text("d", "$.missing").alias("m"), J.text("d", "$.e.deeper").alias("through_scalar"),
    ).collect()[0]
    assert (r.a, r.b, r.c, r.d, r.e, r.k, r.m, r.through_scalar) == (
        "20242025", "true", None, '{"x":1}', "s", "2", None, None
    )


def test_unreadable_text_parses_to_null(spark):
    df = spark.createDataFrame([('{"a":',), ("<html>",), ("  {} ",)], "t string")
    got = [r.ok for r in df.select(J.is_json_object("t", J.parse_document("t")).alias("ok")).collect()]
    assert got == [None, None, True] or got == [False, False, True]


def test_surrogate_key_matches_md5_of_joined_text(spark):
    df = spark.createDataFrame([("2024020001", "17"), ("2024020001", None)], "g string, e string")
    got = [r.k for r in df.select(J.surrogate_key(F.col("g"), F.col("e")).alias("k")).collect()]
    assert got[0] == hashlib.md5(b"2024020001-17").hexdigest()
    assert got[1] == hashlib.md5(f"2024020001-{J.SURROGATE_KEY_NULL}".encode()).hexdigest()


def test_game_type_labels(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "c int")
    assert [r.l for r in df.select(J.game_type_label(F.col("c")).alias("l")).collect()] == [
        "Preseason", "Regular Season", "Playoffs", "Unknown", "Unknown"
    ]


def test_with_keys_adds_and_replaces(spark):
    df = spark.createDataFrame([('{"id": 5, "event": 1}', '{"plays": []}')], "e string, d string")
    out = df.select(
        F.to_json(J.with_keys(J.parse_document("e"), {
            "partition_date": J.text_as_variant(F.lit("2024-10-01")),
            "event": J.parse_document("d"),
        })).alias("j")
    ).collect()[0].j
    import json

    assert json.loads(out) == {"id": 5, "partition_date": "2024-10-01", "event": {"plays": []}}


def test_only_one_json_value_counts_as_a_document(spark):
    # Made-up bodies, some cut off or with text after the object.
    bodies = {
        '{"a":1}': "1", ' {"a":1,"a":2} \n': "2", '{"a":1} trailing': None, '{"a":1}{"b":2}': None,
        '{"a":1},{"b":2}': None, '{"a":1}]': None, '{"a":': None, "": None, None: None,
    }
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = df.select("body", J.text(J.parse_document("body"), "$.a").alias("a")).collect()
    assert {r.body: r.a for r in got} == bodies
