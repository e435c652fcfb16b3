"""Column functions on small rows built here, including odd values."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import hmac

from pyspark.sql import functions as F

from billreach.functions.crypto import ban_hash, open_frame, seal_frame
from billreach.functions.dates import bill_month, month_label, next_bill_month, posting_month
from billreach.functions.normalize import numeric_id, not_soft_deleted, promo_key, unicode_strip, usable_promo_id
from billreach.functions.text import email_valid, last4, missing_field_errors

# A sealing key made up for the tests (32 bytes, URL-safe base64).
KEY = base64.urlsafe_b64encode(bytes(range(32))).decode()
OTHER_KEY = base64.urlsafe_b64encode(bytes(range(100, 132))).decode()


def _one(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_ban_hash_matches_python_hmac(spark):
    values = ["100000000001", " 100000000001 ", "100000000001\t", " X ", "Zoë", "", "a\x1cb\x1f"]
    got = _one(spark, values, "string", lambda c: ban_hash(c, "test-secret"))
    want = [hmac.new(b"test-secret", v.strip().encode(), hashlib.sha256).hexdigest() for v in values]
    assert got == want
    assert got[0] == "ce8d9af8c8bbf32c6b85b1f231054f31ffdfe570819ff8ed46f516100919f4a7"


def test_long_hash_key_is_hashed_first(spark):
    key = "k" * 100
    got = _one(spark, ["abc"], "string", lambda c: ban_hash(c, key))
    assert got == [hmac.new(key.encode(), b"abc", hashlib.sha256).hexdigest()]


def test_unicode_strip_like_python(spark):
    values = ["  a b  ", "\tx\n", "　y ", "z", None]
    assert _one(spark, values, "string", unicode_strip) == [v.strip() if v is not None else None for v in values]


def test_email_check_cases(spark):
    cases = {"user@example.com": True, "bad-email": False, "": False, None: False, " user@example.com": False,
             "a@b@c.com": False, "first.last@sub.example.org": True, "ÜSER@EXAMPLE.COM": True,
             "user@example.com\n": True, "user@examplecom": False, "user@exa mple.com": False}
    got = _one(spark, list(cases), "string", email_valid)
    assert got == list(cases.values())


def test_missing_fields_in_order(spark):
    df = spark.createDataFrame([("1", "Ann", "a@b.co"), ("", None, "x"), (" \t", "B", None), ("0", "false", "e")],
                               "ban string, first_name string, email_address string")
    got = [r[0] for r in df.select(missing_field_errors(["ban", "first_name", "email_address"])).collect()]
    assert got == [[], ["Missing required field: ban", "Missing required field: first_name"],
                   ["Missing required field: ban", "Missing required field: email_address"], []]


def test_posting_month_rules(spark):
    as_of = F.lit(dt.date(2026, 9, 18))
    got = _one(spark, [18, 17, 0, None, 31], "int", lambda c: posting_month(c, as_of))
    assert got == ["09-2026", "10-2026", "10-2026", "10-2026", "09-2026"]
    assert _one(spark, [5], "int", lambda c: posting_month(c, F.lit(dt.date(2026, 12, 20)))) == ["01-2027"]


def test_bill_month_labels(spark):
    days = [dt.date(2026, 12, 15), None, dt.date(2026, 1, 31)]
    assert _one(spark, days, "date", bill_month) == ["12-2026", "", "01-2026"]
    assert _one(spark, days, "date", next_bill_month) == ["01-2027", "", "02-2026"]
    assert _one(spark, days, "date", month_label) == ["Dec 2026", None, "Jan 2026"]


def test_last4(spark):
    assert _one(spark, ["123456789012", "12", None, "X12 ", "Zoë9"], "string", last4) == ["9012", "12", "", "X12 ",
                                                                                          "Zoë9"]


def test_promotion_id_rules(spark):
    values = [" p123 ", "NULL", " null ", "", "  ", None, "Tp13570001"]
    assert _one(spark, values, "string", usable_promo_id) == [True, False, False, False, False, False, True]
    assert _one(spark, [" p123 "], "string", promo_key) == ["P123"]


def test_soft_delete_flags(spark):
    values = ["Y", "y", " Y", "N", "n", " ", None]
    assert _one(spark, values, "string", not_soft_deleted) == [False, False, False, True, True, True, True]


def test_numeric_fan_ids(spark):
    got = _one(spark, ["00000042", "42", " 42 ", "N/A", "", None, "0000000000042"], "string", numeric_id)
    assert [None if g is None else int(g) for g in got] == [42, 42, 42, None, None, None, 42]


def test_seal_round_trip_and_layout(spark):
    bodies = ["{}", '{"a":"Zoë"}', "x" * 1000]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    sealed = seal_frame(df, "body", KEY).collect()
    raw_key = base64.urlsafe_b64decode(KEY)
    for row in sealed:
        token = base64.urlsafe_b64decode(row.token)
        assert "\n" not in row.token and token[0] == 0x80
        mac = hmac.new(raw_key[:16], token[:-32], hashlib.sha256).digest()
        assert mac == token[-32:]
    tokens = spark.createDataFrame([(r.body, r.token) for r in sealed], "body string, token string")
    opened = open_frame(tokens, "token", KEY, "ok", "opened").collect()
    assert all(r.ok and r.opened == r.body for r in opened)


def test_open_rejects_tampered_and_foreign(spark):
    df = spark.createDataFrame([("hello",)], "body string")
    token = seal_frame(df, "body", KEY).first().token
    foreign = seal_frame(df, "body", OTHER_KEY).first().token
    mid = len(token) // 2
    flipped = token[:mid] + ("A" if token[mid] != "A" else "B") + token[mid + 1:]
    rows = [(token,), (flipped,), (foreign,), ("not base64!",), ("",), (None,)]
    got = open_frame(spark.createDataFrame(rows, "token string"), "token", KEY).collect()
    assert [r.ok for r in got] == [True, False, False, False, False, False]
    assert got[0].body == "hello" and all(r.body is None for r in got[1:])
