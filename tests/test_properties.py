"""Column functions against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from billreach.functions.crypto import ban_hash
from billreach.functions.normalize import is_blank
from billreach.functions.text import email_valid

# Characters that exercise the rules: separators, ASCII and Unicode whitespace, letters.
ALPHABET = "ab.@ \t\n\r\x0b\x0c\x1c\x1f\x85\xa0 　üZ1-"
EMAIL = re.compile(r"^[^@\s]+@[^@\s]+\.[^@\s]+$")
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=300)
RUN = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _apply(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@RUN
@given(TEXTS)
def test_email_check_matches_python(spark, values):
    assert _apply(spark, values, email_valid) == [bool(v and EMAIL.match(v)) for v in values]


@RUN
@given(TEXTS)
def test_ban_hash_matches_python(spark, values):
    want = [hmac.new(b"test-secret", v.strip().encode(), hashlib.sha256).hexdigest() for v in values]
    assert _apply(spark, values, lambda c: ban_hash(c, "test-secret")) == want


@RUN
@given(TEXTS)
def test_blank_matches_python_strip(spark, values):
    assert _apply(spark, values, is_blank) == [not v.strip() for v in values]


def _next_month(d):
    return (d.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


DATES = st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2030, 12, 31))


@RUN
@given(st.lists(st.tuples(DATES, st.one_of(st.none(), st.integers(min_value=-1, max_value=40))), min_size=1,
                max_size=200))
def test_posting_month_matches_python(spark, cases):
    from billreach.functions.dates import posting_month

    df = spark.createDataFrame(cases, "d date, close int")
    got = [r[0] for r in df.select(posting_month(F.col("close"), F.col("d"))).collect()]
    want = [(d if (c and c >= d.day) else _next_month(d)).strftime("%m-%Y") for d, c in cases]
    assert got == want


@RUN
@given(st.lists(st.one_of(st.none(), DATES), min_size=1, max_size=200))
def test_bill_months_match_python(spark, days):
    from billreach.functions.dates import bill_month, next_bill_month

    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [tuple(r) for r in df.select(bill_month(F.col("d")), next_bill_month(F.col("d"))).collect()]
    want = [(d.strftime("%m-%Y"), _next_month(d).strftime("%m-%Y")) if d else ("", "") for d in days]
    assert got == want
