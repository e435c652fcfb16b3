"""Audience queries against their plain-SQL statements in DuckDB, on two table sets."""

from __future__ import annotations

import pytest

from billreach.plans import extract_jobs as ex
from tests.conftest import register_views


def _utc(values):
    import datetime as dt

    return tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None)
                 if isinstance(v, dt.datetime) and v.tzinfo else v for v in values)


def _pending_rows(df):
    return sorted((r.ban, r.acct_id, r.curr_fan_id, r.platform_handler, r.current_credit_count, r.bill_cycle_id,
                   r.bill_close_day, r.cg_email, r.cg_first_nm, r.cg_phone_nbr, r.cg_profile_slid, r.cg_fn_ind,
                   [tuple(i) for i in r.credit_details]) for r in df.collect())


def test_pending_audience_is_ordered_by_ban(spark, sf001):
    bans = [r.ban for r in ex.pending_credits_audience(spark, sf001).collect()]
    assert bans == sorted(bans)


def test_sort_limit_previews_first_rows(spark, sf001):
    first = [r.ban for r in ex.audience_sort_limit(spark, sf001, limit=5).collect()]
    every = [r.ban for r in ex.audience_sort_limit(spark, sf001, limit=0).collect()]
    assert first == every[:5]
    assert len(every) == ex.pending_credits_audience(spark, sf001).count()


def test_deduped_audience_counts_activity_rows(spark, sf001):
    deduped = {r.ban: r for r in ex.pending_credits_audience_deduped(spark, sf001).collect()}
    detail = ex.pending_account_join(spark, sf001)
    from pyspark.sql import functions as F

    seg = ex.segment_semi_join(spark, sf001).select("srv_accs_id")
    per_ban = {r.ban: r.n for r in detail.join(seg, "srv_accs_id", "left_semi").groupBy("ban")
               .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {b: r.current_credit_count for b, r in deduped.items()} == per_ban
    assert all(len(r.credit_details) == r.current_credit_count for r in deduped.values())


def test_latest_version_is_unique_per_key(spark, sf001):
    df = ex.latest_transaction_version(spark, sf001)
    keys = [(r.srv_accs_id, r.promo_key, r.promo_seq_nbr) for r in df.collect()]
    assert len(keys) == len(set(keys))
    assert all(r.applications_remaining == 0 for r in ex.applications_remaining(spark, sf001).collect())


def test_backfill_day_matches_single_day(spark, sf001):
    import datetime as dt

    day = dt.date(2026, 9, 15)
    back = ex.audience_backfill(spark, sf001, first_day=day - dt.timedelta(days=1), last_day=day)
    got = {(r.campaign_id, r.ban, r.item_count) for r in back.collect() if r.extract_day == day}
    pend = {("PENDING_CREDITS", r.ban, len(r.credit_details)) for r in ex.pending_credits_audience(spark, sf001)
            .collect()}
    promo = {("PROMOTION_EXPIRY", r.ban, len(r.promo_details)) for r in ex.promotion_expiry_audience(spark, sf001)
             .collect()}
    assert got == pend | promo


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_candidates_pick_the_same_row_as_the_audience_rule(spark, request, which):
    from billreach.plans import audience
    from billreach.settings import DEFAULT_SETTINGS

    base = request.getfixturevalue(which)
    src = ex._src(spark, base)
    full = audience.one_row_per_ban(audience.promotion_expiry_audience(src, DEFAULT_SETTINGS, ordered=False))
    fast = audience.promotion_expiry_candidates(src, DEFAULT_SETTINGS)
    assert sorted(repr(tuple(r)) for r in fast.collect()) == sorted(repr(tuple(r)) for r in full.collect())


def test_rollups_equal_the_audiences_without_order_or_contacts(spark, sf001):
    pending = {repr(tuple(r)) for r in ex.pending_credits_audience(spark, sf001).collect()}
    assert {repr(tuple(r)) for r in ex.pending_account_rollup(spark, sf001).collect()} == pending
    rolled = ex.promo_account_rollup(spark, sf001)
    cols = rolled.columns
    promo = {repr(tuple(r[c] for c in cols)) for r in ex.promotion_expiry_audience(spark, sf001).collect()}
    got = [repr(tuple(r)) for r in rolled.collect()]
    assert len(got) == len(set(got)) and set(got) == promo
