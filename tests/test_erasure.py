"""Customers erased from contact data and history, against plain Python."""

from __future__ import annotations

import hashlib
import hmac

from billreach.plans.erasure import erase_customers

KEY = "test-secret"


def hashed(ban: str) -> str:
    return hmac.new(KEY.encode(), ban.encode(), hashlib.sha256).hexdigest()


def test_erase_customers(spark, tmp_path):
    requests = spark.createDataFrame([(" 101 ",), ("101",), ("102\t",), ("103",), ("",), ("  ",), (None,)], "ban string")
    contacts = [("101", "a"), (" 101", "a"), ("101", "a"), ("999", "b"), ("999", "b"), (None, "c"), ("", "d"), ("1012", "e")]
    history = [("101", None), (hashed("101"), "r:C:101-email"), (hashed("999"), "r:C:102-sms"), ("101", "r:C:102-email"), (hashed("999"), "r:C:999-sms"),
               (hashed("999"), "r:C:999-sms"), ("999", "102-sms"), (None, None), ("x", f"r:C:{hashed('101')}-sms"), ("x", "r:101:7-sms")]
    tables = [spark.createDataFrame(contacts, "ban string, first_name string"), spark.createDataFrame(history, "ban_hash string, transaction_id string")]
    report = erase_customers(*tables, requests, KEY, str(tmp_path / "first"))
    assert {tuple(r) for r in report.collect()} == {("101", 3, 3), ("102", 0, 2), ("103", 0, 0)}
    left = [spark.read.parquet(str(tmp_path / "first" / name)) for name in ("customer_contact", "contact_history")]
    for kept, rows in zip(left, (contacts[3:], history[4:])):
        assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, rows))
    again = erase_customers(*left, requests, KEY, str(tmp_path / "second"))
    assert all((r.contact_rows, r.history_rows) == (0, 0) for r in again.collect())
