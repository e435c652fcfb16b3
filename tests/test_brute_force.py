"""Campaign outcomes against a plain-Python computation over the same audience and history."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import re

import pytest

from billreach.plans import extract_jobs as ex
from billreach.plans import history_jobs as hj
from billreach.settings import DEFAULT_SETTINGS as S


def _key(ban: str) -> str:
    return hmac.new(S.hash_key.encode(), ban.strip().encode(), hashlib.sha256).hexdigest()


def _utc(ts: dt.datetime) -> dt.datetime:
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


def expected_outcomes(audience_rows, history_rows):
    since = S.as_of - dt.timedelta(days=S.suppression_window_days)
    latest = {}
    for h in history_rows:
        if h.campaign_id == "PENDING_CREDITS" and h.status == "CONTACTED" and _utc(h.contact_ts) >= since:
            best = latest.get(h.ban_hash)
            if best is None or (_utc(h.contact_ts), h.event_id) > (_utc(best.contact_ts), best.event_id):
                latest[h.ban_hash] = h
    out = set()
    for a in audience_rows:
        key = _key(a.ban)
        tid = f"{S.run_id}:PENDING_CREDITS:{a.ban or a.acct_id}"
        if key in latest:
            reason = latest[key].reason_code or "RECENT_CAMPAIGN_CONTACT"
            out |= {(key, "EMAIL", "SUPPRESSED", reason, tid + "-email"), (key, "SMS", "SUPPRESSED", reason, tid + "-sms")}
            continue
        registered = bool(a.cg_profile_slid)
        email = a.cg_profile_slid if registered else a.cg_email
        if email:
            out.add((key, "EMAIL", "CONTACTED", None, tid + "-email"))
        if a.cg_phone_nbr:
            out.add((key, "SMS", "CONTACTED", None, tid + "-sms"))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_pending_campaign_matches_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    audience_rows = ex.pending_credits_audience(spark, base).collect()
    history_rows = ex._src(spark, base).contact_history.collect()
    got = {(r.ban_hash, r.channel_type, r.status, r.reason_code, r.transaction_id)
           for r in hj.pending_credits_campaign(spark, base).collect()}
    want = expected_outcomes(audience_rows, history_rows)
    assert got == want
    assert any(s == "SUPPRESSED" for _, _, s, _, _ in want) and any(s == "CONTACTED" for _, _, s, _, _ in want)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_suppression_check_matches_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    src = ex._src(spark, base)
    since = S.as_of - dt.timedelta(days=S.suppression_window_days)
    latest = {}
    for h in src.contact_history.collect():
        if h.campaign_id == "PENDING_CREDITS" and h.status == "CONTACTED" and _utc(h.contact_ts) >= since:
            best = latest.get(h.ban_hash)
            if best is None or (_utc(h.contact_ts), h.event_id) > (_utc(best.contact_ts), best.event_id):
                latest[h.ban_hash] = h
    want = set()
    for a in src.billing_account.collect():
        key = _key(a.acct_nbr)
        hit = latest.get(key)
        want.add((a.acct_id, key, hit is not None, (hit.reason_code or "RECENT_CAMPAIGN_CONTACT") if hit else None))
    got = {tuple(r) for r in hj.suppression_check(spark, base).collect()}
    assert got == want


def test_promotion_campaign_records_match_brute_force(spark, sf001):
    rows = ex.promotion_expiry_audience(spark, sf001).collect()
    best = {}
    for a in rows:
        n = int(bool(a.cg_profile_slid or a.cg_email)) + int(bool(a.cg_phone_nbr))
        best[a.ban] = max(best.get(a.ban, 0), n)
    want = {(a.ban, str(a.acct_id), a.curr_fan_id, best[a.ban],
             "HANDED_OFF" if best[a.ban] else "ELIGIBLE", "HANDED_OFF" if best[a.ban] else "PENDING") for a in rows}
    got = {(r.ban, r.customer_id, r.fan, r.channel_count, r.eligibility_status, r.handoff_status)
           for r in hj.promotion_expiry_campaign(spark, sf001).collect()}
    assert got == want


EMAIL = re.compile(r"^[^@\s]+@[^@\s]+\.[^@\s]+$")
REQUIRED = ["ban", "first_name", "email_address"]


def _missing(row):
    return [f"Missing required field: {f}" for f in REQUIRED
            if row[f] is None or (isinstance(row[f], str) and not row[f].strip())]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_contact_checks_match_brute_force(spark, request, which):
    from collections import Counter

    from billreach.plans import rule_jobs as rj

    base = request.getfixturevalue(which)
    contacts = ex._src(spark, base).customer_contact.collect()
    assert sorted(((r.ban, r.email_address, r.valid) for r in rj.email_check(spark, base).collect()), key=repr) == \
        sorted(((c.ban, c.email_address, bool(c.email_address and EMAIL.match(c.email_address))) for c in contacts),
               key=repr)
    assert sorted(((r.ban, r.is_valid, tuple(r.errors)) for r in rj.required_field_check(spark, base).collect()),
                  key=repr) == sorted(((c.ban, not _missing(c), tuple(_missing(c))) for c in contacts), key=repr)
    counts = Counter(e for c in contacts for e in _missing(c))
    valid = sum(1 for c in contacts if not _missing(c))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    want = [(valid, len(contacts) - valid, e, n, i) for i, (e, n) in enumerate(ranked, start=1)]
    got = sorted((tuple(r) for r in rj.validation_summary(spark, base).collect()), key=lambda t: t[4])
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_keys_match_brute_force(spark, request, which):
    from billreach.plans import rule_jobs as rj

    base = request.getfixturevalue(which)
    src = ex._src(spark, base)
    accounts = src.billing_account.collect()
    assert {tuple(r) for r in rj.account_pseudonymize(spark, base).collect()} == \
        {(a.acct_id, _key(a.acct_nbr)) for a in accounts}
    hexdigest = re.compile(r"^[0-9a-f]{64}$")
    want = {}
    for h in src.contact_history.collect():
        raw = h.campaign_id == "PROMOTION_EXPIRY" and not hexdigest.match(h.ban_hash)
        want[h.event_id] = (h.event_id, h.campaign_id, _key(h.ban_hash) if raw else h.ban_hash)
    assert {tuple(r) for r in hj.history_key_migrate(spark, base).collect()} == set(want.values())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_pending_email_payloads_match_brute_force(spark, request, which):
    from billreach.plans import rule_jobs as rj

    base = request.getfixturevalue(which)
    want = set()
    for a in ex.pending_credits_audience(spark, base).collect():
        email = a.cg_profile_slid if a.cg_profile_slid else a.cg_email
        if not email:
            continue
        tid = f"{S.run_id}:PENDING_CREDITS:{a.ban or a.acct_id}-email"
        want.add((tid, "email", "PENDING_CREDIT", a.cg_first_nm or "", email,
                  ("customerFirstName", "customerPlatform", "onlineRegistered", "banLast4", "credits"),
                  a.cg_first_nm or "", a.platform_handler or "DEFAULT", "Y" if a.cg_profile_slid else "N",
                  (a.ban or "")[-4:], min(3, len(a.credit_details))))
    got = {(r.transaction_id, r.moc, r.template_id, r.to_name, r.to_address, tuple(r.attrib_names),
            r.customer_first_name, r.customer_platform, r.online_registered, r.ban_last4, r.credit_count)
           for r in rj.pending_email_payload(spark, base).collect()}
    assert got == want


def test_promo_email_payloads_match_brute_force(spark, sf001):
    from decimal import Decimal

    from billreach.plans import rule_jobs as rj

    rows = ex.promotion_expiry_audience(spark, sf001).collect()
    by_ban = {}
    for a in rows:
        by_ban.setdefault(a.ban, []).append(a)
    want = set()
    for ban, group in by_ban.items():
        a = max(group, key=lambda r: (int(bool(r.cg_profile_slid or r.cg_email)) + int(bool(r.cg_phone_nbr)),
                                      r.cg_profile_slid or "", r.cg_email or "", r.cg_phone_nbr or "",
                                      r.cg_first_nm or ""))
        email = a.cg_profile_slid if a.cg_profile_slid else a.cg_email
        if not email:
            continue
        total = sum((i.credit_amount or Decimal(0) for i in a.promo_details), Decimal(0))
        balance = a.current_total_balance_due or Decimal(0)
        d = a.current_bill_cycle_date
        nxt = (d.replace(day=1) + dt.timedelta(days=32)) if d else None
        want.add((f"{S.run_id}:PROMOTION_EXPIRY:{ban}-email", email,
                  d.strftime("%m-%Y") if d else "", nxt.strftime("%m-%Y") if nxt else "",
                  float(balance), round(float(balance - total), 6), a.completed_promo_count or 0,
                  round(float(total), 6), min(3, len(a.promo_details))))
    got = {(r.transaction_id, r.to_address, r.curr_bill_date, r.next_bill_date, r.current_bill_total,
            round(r.estimated_next_bill_total, 6), r.total_expiring_promos, round(r.total_expiring_amount, 6),
            r.promo_count) for r in rj.promo_email_payload(spark, sf001).collect()}
    assert got == want
