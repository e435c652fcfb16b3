"""Worked cases on tables built here: repeats, versions, config defaults, partition independence."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from billreach.operators import filters, joins, rollups
from billreach.operators.routing import active_campaign_gate, campaign_configs
from billreach.plans import extract_jobs as ex

D = dt.date(2026, 9, 15)


def test_repeated_contact_rows_repeat_items(spark):
    detail = spark.createDataFrame(
        [("100000000001", 1, 10, "5550001111", "42", "P1", Decimal("-25"), D, D, 3, 20, None)],
        "acct_nbr string, acct_id bigint, srv_accs_id bigint, curr_srv_accs_nbr string, curr_fan_id string, "
        "promo_id string, actvt_amt decimal(18,2), actvt_eff_dt date, actvt_add_dt date, bl_cyc_id int, "
        "bl_cyc_clos_day int, pltfm_hndlr string")
    contacts = spark.createDataFrame([(" 100000000001", "a@example.com", "A", "1", None, True),
                                      ("100000000001 ", "b@example.com", "B", "2", None, False)],
                                     "ban string, email_address string, first_name string, phone_nbr string, "
                                     "profile_slid string, fn_ind boolean")
    out = rollups.pending_account_rollup(joins.contact_left_join(detail, contacts)).first()
    assert out.current_credit_count == 2 and len(out.credit_details) == 2
    assert (out.cg_email, out.cg_first_nm, out.cg_fn_ind) == ("b@example.com", "B", True)


def test_deleted_newer_version_does_not_hide_completed_one(spark):
    cols = ("srv_accs_id bigint, acct_id bigint, srv_accs_nbr string, promo_id string, promo_seq_nbr bigint, "
            "promo_sts_cd string, crdt_start_seq_nbr int, promo_amt decimal(18,2), trans_tstz timestamp, "
            "adj_cnt_nbr int, bl_cyc_cnt_nbr int, del_ind string, updt_dt_tm timestamp_ntz, load_dt_tm timestamp_ntz")
    t0 = dt.datetime(2026, 9, 15, 1)
    rows = [(1, 1, "555", " tp1 ", 1, "F", 1, Decimal("-10"), None, 36, 36, "N", t0, t0),
            (1, 1, "555", "TP1", 1, "F", 1, Decimal("-11"), None, 36, 36, "Y", t0 + dt.timedelta(hours=1),
             t0 + dt.timedelta(hours=1)),
            (1, 1, "555", "TP1", 2, "f ", 1, Decimal("-12"), None, 36, 36, None, t0, t0),
            (1, 1, "555", "TP1", 2, "F", 1, Decimal("-13"), None, 36, 36, None, None, t0)]
    txn = spark.createDataFrame(rows, cols)
    catalog = spark.createDataFrame([("TP1",)], "cpc_promo_id string")
    latest = rollups.latest_transaction_version(filters.completed_promo_filter(txn, catalog, D)).collect()
    assert sorted((r.promo_seq_nbr, r.promo_amt) for r in latest) == [(1, Decimal("-10.00")), (2, Decimal("-13.00"))]


def test_config_defaults_and_unknown_keys(spark):
    configs = campaign_configs(spark, {"D": {"X": {"active": True, "unknown": "y"}, "Y": {}}})
    work = spark.createDataFrame([("e1", "X", "D"), ("e2", "Y", "D"), ("e3", "X", "OTHER")],
                                 "event_id string, campaign_id string, domain string")
    got = [(r.event_id, r.suppression_window_days) for r in active_campaign_gate(work, configs).collect()]
    assert got == [("e1", 30)]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    def rows():
        return sorted(repr(tuple(r)) for r in ex.pending_credits_audience(spark, sf001).collect())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
