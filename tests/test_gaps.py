"""The report on accounts that runs left out, against a plain computation over the same tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from collections import defaultdict

import pytest

from billreach.plans.audit_jobs import RECORDED, outreach_gap_report
from billreach.plans.extract_jobs import audience_backfill
from billreach.settings import DEFAULT_SETTINGS as S


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_outreach_gaps(spark, request, which):
    base = request.getfixturevalue(which)
    seen = defaultdict(set)
    for r in spark.read.parquet(f"{base}/contact_history.parquet").selectExpr(
            "campaign_id", "trim(ban_hash) who", "to_date(contact_ts) day", "event_id", "status").distinct().collect():
        seen[r.campaign_id, r.who, r.day].add((r.event_id, r.status))
    reachable = {(r.ban or "").strip() for r in spark.read.parquet(f"{base}/customer_contact.parquet").collect()
                 if r.account_type == "WIRELESS" and (r.email_address or r.phone_nbr or r.profile_slid)}
    got = outreach_gap_report(spark, base).collect()
    due = audience_backfill(spark, base).collect()
    assert sorted((r.extract_day, r.campaign_id, r.ban) for r in got) == sorted((r.extract_day, r.campaign_id, r.ban) for r in due)
    for r in got:
        ban, day = r.ban.strip(), r.extract_day + dt.timedelta(days=1)
        events = set(seen[r.campaign_id, hmac.new(S.hash_key.encode(), ban.encode(), hashlib.sha256).hexdigest(), day])
        if r.campaign_id == "PROMOTION_EXPIRY":
            events |= seen[r.campaign_id, ban, day]
        statuses = {status for _, status in events}
        want = next((s for s in RECORDED if s in statuses), "MISSED" if ban in reachable else "NO_CHANNEL")
        assert (r.outcome, r.events) == (want, len({e for e, _ in events}))
