"""Plan shape: no Python UDFs and no pairwise joins in the data path; filters reach the scans."""

from __future__ import annotations

import pytest

from billreach.plans import extract_jobs, history_jobs, rule_jobs

PLANNED = [
    (extract_jobs, "pending_credits_audience"), (extract_jobs, "promotion_expiry_audience"),
    (extract_jobs, "pending_credits_audience_deduped"), (extract_jobs, "audience_backfill"),
    (rule_jobs, "credit_list"), (rule_jobs, "pending_email_payload"), (rule_jobs, "promo_sms_payload"),
    (rule_jobs, "validation_summary"), (rule_jobs, "account_pseudonymize"),
    (history_jobs, "suppression_check"), (history_jobs, "run_reconciliation"), (history_jobs, "latest_contact"),
    (history_jobs, "contact_frequency"),
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", PLANNED, ids=[n for _, n in PLANNED])
def test_no_python_or_pairwise_joins(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    assert not [f for f in FORBIDDEN if f in plan]


def test_day_filter_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = _plan(extract_jobs.pending_activity_filter(spark, sf001))
    assert "PushedFilters: [IsNotNull(bill_sys_geo_id), IsNotNull(actvt_add_dt)" in plan
    assert "EqualTo(actvt_add_dt,2026-09-15)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = _plan(history_jobs.latest_contact(spark, sf001))
    assert "ReadSchema: struct<event_id:string,ban_hash:string,campaign_id:string,channel_type:string," \
           "status:string,reason_code:string,contact_ts:timestamp>" in plan
