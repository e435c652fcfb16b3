"""Operators on small candidate, history and message rows built here."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from billreach.operators import history as hist
from billreach.operators import messages as msg
from billreach.operators import rules
from billreach.operators.payloads import channel_fanout, pending_payloads, promo_payloads
from billreach.plans.campaigns import prepare_work, render
from billreach.settings import DEFAULT_SETTINGS, PENDING_CREDITS, PROMOTION_EXPIRY
from billreach.sources.candidates import parse_items

S = DEFAULT_SETTINGS
UTC = dt.timezone.utc

CREDIT = "struct<promo_id:string,phone_number:string,srv_accs_id:bigint,credit_amount:decimal(18,2)," \
         "effective_date:date,added_date:date>"
PENDING_DDL = ("ban string, acct_id bigint, curr_fan_id string, platform_handler string, current_credit_count bigint, "
               f"bill_cycle_id int, bill_close_day int, cg_email string, cg_first_nm string, cg_phone_nbr string, "
               f"cg_profile_slid string, cg_fn_ind boolean, credit_details array<{CREDIT}>")


def credit(amount, phone="5550002718", promo="P1"):
    return (promo, phone, 1, Decimal(str(amount)), dt.date(2026, 9, 1), dt.date(2026, 9, 15))


def pending_row(ban="100000000001", email="a@example.com", phone="5551234567", slid=None, items=None, close=20,
                platform=None, first="Ann"):
    return (ban, 1, "42", platform, len(items or []), 3, close, email, first, phone, slid, False,
            items if items is not None else [credit(-25)])


def test_first_three_items_by_position(spark):
    items = [credit(a, promo=f"P{i}") for i, a in enumerate([-25, -10, -5, -15])]
    df = spark.createDataFrame([pending_row(items=items)], PENDING_DDL)
    got = df.select(F.explode(rules.credit_list(df, F.lit(dt.date(2026, 9, 16))))).collect()
    assert [r[0].sequence for r in got] == [1, 2, 3]
    assert [r[0].creditAmount for r in got] == [-25.0, -10.0, -5.0]
    assert got[0][0].creditType == "Trade In" and got[0][0].creditName == "Trade In"
    assert got[0][0].lineLast4 == "2718" and got[0][0].postingDate == "09-2026"


def test_null_items_give_empty_list(spark):
    df = spark.createDataFrame([pending_row(items=[])], PENDING_DDL).withColumn(
        "credit_details", F.lit(None).cast(f"array<{CREDIT}>"))
    assert df.select(rules.credit_list(df, F.lit(dt.date(2026, 9, 16)))).first()[0] == []


@pytest.mark.parametrize("email,phone,slid,want", [
    ("a@example.com", "5551234567", None, (False, "a@example.com", "5551234567")),
    ("a@example.com", "", None, (False, "a@example.com", None)),
    ("", "5551234567", None, (False, None, "5551234567")),
    ("", "", "", (False, None, None)),
    ("a@example.com", None, "login@example.com", (True, "login@example.com", None)),
    (" ", " ", None, (False, " ", " ")),
])
def test_contact_resolve_cases(spark, email, phone, slid, want):
    df = spark.createDataFrame([pending_row(email=email, phone=phone, slid=slid, first=None)], PENDING_DDL)
    r = rules.contact_resolve(df).first()
    assert (r.online_registered, r.email, r.phone) == want
    assert r.first_name == ""


def test_bill_impact_cases(spark):
    ddl = "ban string, current_total_balance_due decimal(18,2), completed_promo_count bigint, " \
          "promo_details array<struct<credit_amount:decimal(18,2)>>"
    rows = [("a", Decimal("245.76"), 1, [(Decimal("-25"),)]), ("b", Decimal("125.50"), 1, [(Decimal("25"),)]),
            ("c", Decimal("100"), None, [(Decimal(x),) for x in ("-25", "-10", "-5", "-15")]),
            ("d", None, 2, [(None,), (Decimal("-1.10"),)])]
    got = {r.ban: (r.total_expiring_amount, r.estimated_next_bill, r.total_expiring_promos)
           for r in rules.bill_impact(spark.createDataFrame(rows, ddl)).collect()}
    assert got["a"] == (Decimal("-25.00"), Decimal("270.76"), 1)
    assert got["b"] == (Decimal("25.00"), Decimal("100.50"), 1)
    assert got["c"] == (Decimal("-55.00"), Decimal("155.00"), 0)
    assert got["d"] == (Decimal("-1.10"), Decimal("1.10"), 2)


def _history(spark, rows):
    return spark.createDataFrame(rows, "event_id string, ban_hash string, campaign_id string, channel_type string, "
                                       "status string, reason_code string, transaction_id string, "
                                       "contact_ts timestamp, created_ts timestamp")


def test_suppression_window_edges(spark):
    as_of = dt.datetime(2026, 9, 16, 8, tzinfo=UTC)
    edge = as_of - dt.timedelta(days=30)
    rows = [("e1", "k1", PENDING_CREDITS, "EMAIL", "CONTACTED", None, None, edge, edge),
            ("e2", "k2", PENDING_CREDITS, "EMAIL", "CONTACTED", None, None, edge - dt.timedelta(seconds=1), edge),
            ("e3", "k3", PENDING_CREDITS, "SMS", "SUPPRESSED", None, None, as_of, as_of),
            ("e4", "k4", PROMOTION_EXPIRY, "SMS", "CONTACTED", None, None, as_of, as_of),
            ("e5", "k5", PENDING_CREDITS, "SMS", "CONTACTED", "", None, as_of + dt.timedelta(days=3), as_of),
            ("e6", "k6", PENDING_CREDITS, "SMS", "CONTACTED", "OLD", None, as_of - dt.timedelta(days=2), as_of),
            ("e7", "k6", PENDING_CREDITS, "EMAIL", "CONTACTED", "NEW", None, as_of - dt.timedelta(days=1), as_of)]
    work = spark.createDataFrame([(f"k{i}",) for i in range(1, 8)], "ban_hash string")
    got = {r.ban_hash: (r.suppressed, r.suppression_reason) for r in
           hist.suppression_check(work, _history(spark, rows), PENDING_CREDITS, as_of, 30).collect()}
    assert got == {"k1": (True, "RECENT_CAMPAIGN_CONTACT"), "k2": (False, None), "k3": (False, None),
                   "k4": (False, None), "k5": (True, "RECENT_CAMPAIGN_CONTACT"), "k6": (True, "NEW"),
                   "k7": (False, None)}


def test_latest_contact_tie_goes_to_greatest_event(spark):
    t = dt.datetime(2026, 9, 1, tzinfo=UTC)
    rows = [("a", "k", PENDING_CREDITS, "EMAIL", "CONTACTED", "R1", None, t, t),
            ("b", "k", PENDING_CREDITS, "SMS", "CONTACTED", "R2", None, t, t),
            ("b", "k", PENDING_CREDITS, "SMS", "CONTACTED", "R2", None, t, t),
            ("c", "k", PENDING_CREDITS, "SMS", "FAILED", None, None, t + dt.timedelta(1), t)]
    r = hist.latest_contact(_history(spark, rows)).collect()
    assert [(x.event_id, x.reason_code) for x in r] == [("b", "R2")]


def test_history_append_is_idempotent(spark, tmp_path):
    t = dt.datetime(2026, 9, 1, tzinfo=UTC)
    rows = [("a", "k", PENDING_CREDITS, " email ", "contacted", None, "r:c:1-email", t, t + dt.timedelta(1)),
            ("a", "k", PENDING_CREDITS, " email ", "contacted", None, "r:c:1-email", t, t + dt.timedelta(1)),
            ("b", "k", PENDING_CREDITS, "PUSH", "CONTACTED", None, None, t, t)]
    from billreach.plans.history_jobs import append_events

    store = str(tmp_path / "store")
    rejected = append_events(spark, _history(spark, rows), store).collect()
    append_events(spark, _history(spark, rows), store)
    stored = hist.read_history(spark, store).collect()
    assert [(r.event_id, r.channel_type, r.status, r.created_ts == r.contact_ts) for r in stored] == \
        [("a", "EMAIL", "CONTACTED", True)]
    assert [r.event_id for r in rejected] == ["b"]


def test_outcome_validate_status_first(spark):
    t = dt.datetime(2026, 9, 1, tzinfo=UTC)
    rows = [("a", "k", PENDING_CREDITS, "sms", "contacted", None, None, t, t),
            ("b", "k", PENDING_CREDITS, "PUSH", "OPENED", None, None, t, t),
            ("c", "k", PENDING_CREDITS, "PUSH", "FAILED", None, None, t, t)]
    got = [(r.accepted, r.reject_reason) for r in hist.outcome_validate(_history(spark, rows)).collect()]
    assert got == [(True, None), (False, "UNSUPPORTED_STATUS"), (False, "UNSUPPORTED_CHANNEL")]


def test_pending_payload_shapes(spark):
    df = spark.createDataFrame([pending_row(platform="", items=[credit(-25), credit(-10)])], PENDING_DDL)
    work = prepare_work(df, PENDING_CREDITS, S)
    out = {r.channel_type: json.loads(r.payload) for r in
           pending_payloads(channel_fanout(work, F.col("work_key")), S).collect()}
    email, sms = out["EMAIL"]["event"], out["SMS"]["event"]
    head = email["recipientData"][0]["header"]
    assert head["transactionId"] == "run-20260916-0001:PENDING_CREDITS:100000000001-email"
    assert head["scenarioName"] == "" and "scenarioName" not in sms["recipientData"][0]["header"]
    assert email["recipientData"][0]["emaildata"]["address"]["cc"] == []
    assert [a["name"] for a in email["attribData"]] == ["customerFirstName", "customerPlatform", "onlineRegistered",
                                                       "banLast4", "credits"]
    attrs = {a["name"]: a["value"] for a in sms["attribData"]}
    assert attrs["customerPlatform"] == "DEFAULT" and attrs["banLast4"] == "0001"
    assert [c["creditAmount"] for c in attrs["credits"]] == [-25.0, -10.0]
    assert sms["recipientData"][0]["smsData"]["details"]["contactData"]["phoneNumber"]["number"] == "5551234567"


def test_suppressed_account_gives_two_events(spark):
    df = spark.createDataFrame([pending_row(phone=None)], PENDING_DDL)
    work = prepare_work(df, PENDING_CREDITS, S)
    key = work.first().ban_hash
    t = dt.datetime(2026, 9, 10, tzinfo=UTC)
    history = _history(spark, [("h", key, PENDING_CREDITS, "EMAIL", "CONTACTED", None, None, t, t)])
    rows = render(work, PENDING_CREDITS, S, history).collect()
    assert sorted((r.channel_type, r.suppressed, r.payload is None) for r in rows) == \
        [("EMAIL", True, True), ("SMS", True, True)]


def test_promo_sms_nests_attributes(spark):
    item = "struct<credit_amount:decimal(18,2),phone_number:string>"
    ddl = ("ban string, acct_id bigint, curr_fan_id string, current_bill_cycle_date date, "
           "current_total_balance_due decimal(18,2), completed_promo_count bigint, cg_email string, "
           f"cg_first_nm string, cg_phone_nbr string, cg_profile_slid string, promo_details array<{item}>")
    df = spark.createDataFrame([("200000000002", 2, "7", dt.date(2026, 12, 15), Decimal("100"), 4, "b@example.com",
                                 "Bo", "5550001111", None, [(Decimal(x), "5550009999") for x in
                                                             ("-25", "-10", "-5", "-15")])], ddl)
    work = prepare_work(df, PROMOTION_EXPIRY, S)
    out = {r.channel_type: json.loads(r.payload) for r in
           promo_payloads(channel_fanout(work, F.col("work_key")), S).collect()}
    sms = out["SMS"]["event"]
    assert "attribData" not in sms
    rec = sms["recipientData"][0]
    attrs = {a["name"]: a["value"] for a in rec["attribData"]}
    assert list(attrs) == [a["name"] for a in out["EMAIL"]["event"]["attribData"]] == [
        "customerFirstName", "customerPlatform", "onlineRegistered", "banLast4", "currBillDate", "nextBillDate", "currentBillTotal",
        "estimatedNextBillTotal", "totalExpiringPromos", "totalExpiringAmount", "promoList"]
    assert attrs["currBillDate"] == "12-2026" and attrs["nextBillDate"] == "01-2027"
    assert attrs["totalExpiringAmount"] == -55.0 and attrs["estimatedNextBillTotal"] == 155.0
    assert attrs["totalExpiringPromos"] == 4 and len(attrs["promoList"]) == 3
    request = rec["smsData"]["details"]["contactData"]["requestId"]
    assert request.startswith("run-20260916-0001:PROMOTION_EXPIRY:200000000002-sms-req-")
    again = promo_payloads(channel_fanout(work, F.col("work_key")), S).filter("channel_type = 'SMS'").first()
    assert json.loads(again.payload)["event"]["recipientData"][0]["smsData"]["details"]["contactData"][
        "requestId"] == request


def test_envelope_round_trip(spark):
    df = spark.createDataFrame([pending_row(ban="123456789"), pending_row(ban="")], PENDING_DDL)
    env = msg.work_message_build(df, "run-1", PENDING_CREDITS, "BILLING_CHANGE")
    rows = env.collect()
    assert rows[0].idempotency_key == "run-1:PENDING_CREDITS:123456789"
    assert rows[1].idempotency_key == "run-1:PENDING_CREDITS:1"
    assert rows[0].correlation_id != rows[1].correlation_id
    body = json.loads(rows[0].envelope_json)
    assert body["source_context"]["BAN"] == "123456789" and body["manual_run"] is False
    assert "CG_PROFILE_SLID" in body["source_context"]
    raw = spark.createDataFrame([(rows[0].envelope_json,), ('{"run_id":"r","domain":"d","x":1}',), ("nope",)],
                                "raw string")
    parsed = msg.work_message_parse(raw).collect()
    assert parsed[0].ok and parsed[0].idempotency_key == rows[0].idempotency_key
    assert json.loads(parsed[0].source_context)["BAN"] == "123456789"
    assert (parsed[1].ok, parsed[1].error, parsed[1].attempt_count, parsed[1].ban) == \
        (False, "Missing required field: campaign_id", 0, "")
    assert (parsed[2].ok, parsed[2].error) == (False, "Invalid JSON")


def test_item_text_parsing(spark):
    good = '[{"PROMO_ID":"P1","CREDIT_AMOUNT":-25}]'
    rows = [(good,), (good.replace('"', '""'),), (good[:15],), ("",), (None,), ('{"PROMO_ID":"P1"}',)]
    ddl = "array<struct<PROMO_ID:string,CREDIT_AMOUNT:decimal(18,2)>>"
    got = spark.createDataFrame(rows, "t string").select(parse_items(F.col("t"), ddl).alias("p")).collect()
    assert [(len(r.p["items"]), r.p["ok"], r.p["raw"]) for r in got] == [
        (1, True, None), (1, True, None), (0, False, good[:15]), (0, True, None), (0, True, None),
        (0, False, '{"PROMO_ID":"P1"}')]


def test_parse_derives_missing_key(spark):
    raw = spark.createDataFrame([('{"run_id":"r","campaign_id":"c","domain":"d","account_id":"7"}',),
                                 ('{"run_id":"r","campaign_id":"c","domain":"d","ban":"B","idempotency_key":""}',)],
                                "raw string")
    rows = msg.work_message_parse(raw).collect()
    assert [r.idempotency_key for r in rows] == ["r:c:7", "r:c:B"]
    assert all(r.ok and r.correlation_id for r in rows)
