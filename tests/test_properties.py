"""Property tests: generated sale-date and number texts against a plain-Python reading of the rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.dates import normalize_date_text
from tillroll.functions.numbers import parse_price, parse_whole_number

THAI = dict(zip("0123456789", "๐๑๒๓๔๕๖๗๘๙"))
SHAPE = re.compile(r"([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})(?: ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}))?")


def expected_timestamp(text):
    if text is None:
        return None
    digits = text.translate(str.maketrans("๐๑๒๓๔๕๖๗๘๙", "0123456789"))
    m = SHAPE.fullmatch(digits)
    if not m:
        return None
    year = int(m.group(1))
    if year > 2500:
        year -= 543
    h, mi, s = (int(m.group(i)) if m.group(i) else 0 for i in (5, 6, 7))
    try:
        return dt.datetime(year, int(m.group(3)), int(m.group(4)), h, mi, s)
    except ValueError:
        return None


def _part(width_max):
    return st.integers(0, 10 ** width_max - 1).map(str) | st.integers(0, 9).map(lambda v: f"0{v}")


@st.composite
def date_texts(draw):
    year = str(draw(st.integers(1000, 9999)))
    seps = draw(st.sampled_from(["--", "//", "-/", "/-", "..", "-"]))
    month, day = draw(_part(2)), draw(_part(2))
    text = year + seps[0] + month + (seps[1] if len(seps) > 1 else "") + day
    if draw(st.booleans()):
        text += draw(st.sampled_from([" ", "T", "  "])) + ":".join(draw(_part(2)) for _ in range(draw(st.integers(2, 3))))
    if draw(st.integers(0, 9)) == 0:
        text = draw(st.sampled_from([" ", "x", "\n"])) + text
    if draw(st.integers(0, 9)) == 0:
        text = text + draw(st.sampled_from([" ", "Z", "\n"]))
    if draw(st.integers(0, 3)) == 0:
        text = "".join(THAI.get(c, c) for c in text)
    return text


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.large_base_example, HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(date_texts(), min_size=300, max_size=300))
def test_date_text_follows_the_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["ts"] for r in df.select("i", normalize_date_text(F.col("t")).alias("ts")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == expected_timestamp(text), repr(text)


NULL_TOKENS = {"", "na", "n/a", "null"}


def expected_numbers(text):
    if text is None:
        return None, None
    t = text.strip(" \t\n\r\f\v")
    if t.lower() in NULL_TOKENS:
        return None, None
    whole = int(t.split(".")[0]) if re.fullmatch(r"-?[0-9]+(\.0*)?", t) else None
    price = Decimal(t).quantize(Decimal("0.01")) if re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", t) else None
    return whole, price


number_texts = st.builds(
    lambda pad1, sign, body, frac, pad2: pad1 + sign + body + frac + pad2,
    st.sampled_from(["", " ", "\t", "  "]), st.sampled_from(["", "-", "+"]),
    st.sampled_from(["0", "7", "12", "1299", "1,299", "two", "NA", "n/A", "null", ""]),
    st.sampled_from(["", ".", ".0", ".00", ".000", ".5", ".50", ".123"]), st.sampled_from(["", " ", "\n"]))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.large_base_example, HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(number_texts, min_size=200, max_size=200))
def test_number_text_follows_the_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: (r["n"], r["p"]) for r in df.select(
        "i", parse_whole_number(F.col("t")).alias("n"), parse_price(F.col("t")).alias("p")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == expected_numbers(text), repr(text)
