"""UTF-8 repair, validity and prefix expressions against the decoder vectors and a model."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from relayline.functions.utf8 import (
    decode_utf8,
    is_well_formed_utf8,
    repair_utf8,
    well_formed_prefix_length,
)
from tests import jvm_utf8

# Payload bytes before and after repair, in hex, as the JVM decoder gives them.
VECTORS = [
    ("empty", "", ""),
    ("ascii", "68656C6C6F", "68656C6C6F"),
    ("two bytes", "C3A9", "C3A9"),
    ("three bytes", "E4B8AD", "E4B8AD"),
    ("four bytes", "F09F9880", "F09F9880"),
    ("bom", "EFBBBF41", "EFBBBF41"),
    ("nul", "410042", "410042"),
    ("newline", "410A42", "410A42"),
    ("literal replacement", "EFBFBD", "EFBFBD"),
    ("illegal byte", "FF", "EFBFBD"),
    ("lone continuation", "80", "EFBFBD"),
    ("bad continuation", "C328", "EFBFBD28"),
    ("truncated three bytes", "E282", "EFBFBD"),
    ("truncated four bytes", "F09F98", "EFBFBD"),
    ("overlong two bytes", "C0AF", "EFBFBDEFBFBD"),
    ("overlong three bytes", "E08080", "EFBFBDEFBFBDEFBFBD"),
    ("above U+10FFFF", "F4908080", "EFBFBDEFBFBDEFBFBDEFBFBD"),
    ("surrogate", "EDA080", "EFBFBD"),
    ("truncated surrogate", "EDA0", "EFBFBD"),
    ("truncated surrogate then ASCII", "EDA041", "EFBFBD41"),
    ("surrogate pair", "EDA0BDEDB880", "EFBFBDEFBFBD"),
]


def _frame(spark, payloads):
    return spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, b binary")


def test_repair_matches_vectors(spark):
    df = spark.createDataFrame(VECTORS, "name string, raw string, want string").select(
        "name", "want", F.unhex("raw").alias("b")
    )
    got = df.select("name", "want", F.hex(repair_utf8("b")).alias("got"), is_well_formed_utf8("b").alias("ok"))
    for row in got.collect():
        assert row.got == row.want, row.name
        assert row.ok == (row.got == dict((n, r) for n, r, _ in VECTORS)[row.name]), row.name


def test_null_passes_through(spark):
    df = spark.createDataFrame([(None,)], "b binary")
    row = df.select(
        repair_utf8("b").alias("r"), decode_utf8("b").alias("t"), is_well_formed_utf8("b").alias("v")
    ).first()
    assert row.r is None and row.t is None and row.v is None


def test_prefix_of_vectors(spark):
    payloads = [bytes.fromhex(raw) for _, raw, _ in VECTORS] + [
        "héllo".encode() + b"\xe2\x82",
        b"abc\xff\xfe",
        "中文".encode() + b"\xf0\x9f",
    ]
    got = _frame(spark, payloads).select("i", well_formed_prefix_length("b").alias("p")).orderBy("i").collect()
    assert [r.p for r in got] == [jvm_utf8.well_formed_prefix(p) for p in payloads]


def test_plan_stays_in_the_jvm(spark):
    df = _frame(spark, [b"a"]).select(repair_utf8("b"), is_well_formed_utf8("b"), well_formed_prefix_length("b"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


_BOUNDARY = [0x00, 0x41, 0x7F, 0x80, 0xBF, 0xC0, 0xC1, 0xC2, 0xDF, 0xE0, 0xE1, 0xED, 0xEE, 0xEF, 0xF0, 0xF1, 0xF4, 0xF5, 0xFF, 0xA0, 0x9F, 0x8F, 0x90]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(st.sampled_from(_BOUNDARY), max_size=7).map(bytes), min_size=1, max_size=25))
def test_repair_matches_decoder_model(spark, payloads):
    rows = _frame(spark, payloads).select(
        "i",
        repair_utf8("b").alias("r"),
        repair_utf8(repair_utf8("b")).alias("rr"),
        is_well_formed_utf8("b").alias("ok"),
        well_formed_prefix_length("b").alias("p"),
    ).orderBy("i").collect()
    for payload, row in zip(payloads, rows):
        assert bytes(row.r) == jvm_utf8.repair(payload), payload.hex()
        assert bytes(row.rr) == bytes(row.r)
        assert row.ok == (jvm_utf8.repair(payload) == payload)
        assert row.p == jvm_utf8.well_formed_prefix_brute_force(payload) == jvm_utf8.well_formed_prefix(payload)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30), min_size=1, max_size=20))
def test_valid_text_passes_byte_for_byte(spark, texts):
    payloads = [("﻿" if i % 3 == 0 else "") + t + ("\x00\r\n" if i % 2 else "") for i, t in enumerate(texts)]
    encoded = [p.encode("utf-8") for p in payloads]
    rows = _frame(spark, encoded).select(
        "i", repair_utf8("b").alias("r"), decode_utf8("b").alias("t"), is_well_formed_utf8("b").alias("ok")
    ).orderBy("i").collect()
    for text, raw, row in zip(payloads, encoded, rows):
        assert bytes(row.r) == raw and row.t == text and row.ok
