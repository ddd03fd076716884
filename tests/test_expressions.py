"""Column expressions against plain Python statements of the same rules, on drawn text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockrecon.functions import ci_key, is_blank, item_number, latin1_text, text_eq, ymd_date

TEXT = st.text(alphabet=" 0123456789+-aAé.\t", max_size=8)


def python_item_number(text):
    if text is None:
        return None
    t = text.strip(" ")
    if t == "":
        return 0
    if re.fullmatch(r"[+-]?[0-9]+", t):
        n = int(t)
        return n if -(2**31) <= n < 2**31 else None
    return None


def python_ymd(text):
    if text is None:
        return None
    t = text.rstrip(" ")
    if not re.fullmatch(r"[0-9]{8}", t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y%m%d").date()
    except ValueError:
        return None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40))
def test_item_number_and_blank_tests_follow_their_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(
        "t", item_number("t").alias("n"), is_blank("t").alias("b"), ci_key("t").alias("k")
    ).collect()
    for row in rows:
        t = row["t"]
        assert row["n"] == python_item_number(t)
        assert row["b"] == (False if t is None else t.rstrip(" ") == "")
        assert row["k"] == (None if t is None else t.rstrip(" ").upper())


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789 -", max_size=10),
                          st.dates(dt.date(1900, 1, 1), dt.date(2099, 12, 31)).map(
                              lambda d: d.strftime("%Y%m%d"))), min_size=1, max_size=40))
def test_ymd_dates_follow_their_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    for row in df.select("t", ymd_date("t").alias("d")).collect():
        assert row["d"] == python_ymd(row["t"])


def test_text_equality_ignores_trailing_blanks_only(spark):
    df = spark.createDataFrame([("SRC",), ("SRC   ",), (" SRC",), ("src",), (None,)], "t string")
    assert [r["e"] for r in df.select(text_eq("t", "SRC").alias("e")).collect()] == [
        True, True, False, False, None,
    ]


def test_latin1_text_reads_every_byte(spark):
    raw = bytes(range(256))
    df = spark.createDataFrame([(bytearray(raw),), (None,)], "b binary")
    texts = [r["t"] for r in df.select(latin1_text("b").alias("t")).collect()]
    assert texts == [raw.decode("latin-1"), None]
    assert df.select(F.length(latin1_text("b"))).first()[0] == 256
