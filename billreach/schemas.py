"""Declared schemas: source tables, campaign candidates and operational records.

Sources are conformed to these once, at the reader, so every later step can
trust names and types (text ids stay text, money stays decimal).
"""

from __future__ import annotations

MONEY = "decimal(18,2)"


SOURCE_DDL = {
    "promo_credit_rule": "promo_id bigint, promo_trade_req_ind string, promo_sub_type_cd string, "
                         "promo_nm string, cpc_promo_id string",
    "bill_cycle": "bl_cyc_id int, bill_mkt_geo_id int, bl_cyc_clos_day int",
    "org_hierarchy": "fan_id bigint, fincl_lblty_cd string, rpt_acct_nbr string, fan_nm string, "
                     "ent_type_cd string, mblty_sgmnt_rlp_alt_desc string",
    "fan_platform": "fan_id string, pltfm_hndlr string, snpsht_dt date",
    "billing_account": "acct_id bigint, acct_nbr string, bill_sys_geo_id int, bill_mkt_geo_id int, "
                       "acct_open_dt date",
    "subscription": "srv_accs_id bigint, acct_id bigint, bill_sys_geo_id int, curr_srv_accs_nbr string, "
                    "curr_fan_id string, bl_cyc_id int",
    "bill_statement": "acct_id bigint, bill_sys_geo_id int, bl_cyc_dt date, tot_bal_due_amt decimal(18,2), "
                      "curr_blng_ind string",
    "customer_contact": "ban string, email_address string, first_name string, phone_nbr string, "
                        "profile_slid string, fn_ind boolean, account_type string",
    "pending_activity": "srv_accs_id bigint, bill_sys_geo_id int, actvt_seq_nbr int, actvt_amt decimal(18,2), "
                        "actvt_eff_dt date, actvt_add_dt date, load_dt_tm timestamp_ntz, "
                        "updt_dt_tm timestamp_ntz, promo_id string, promo_curr_crdt_cnt_nbr int",
    "promo_history": "srv_accs_id bigint, promo_id string, promo_sts_cd string, promo_sts_dt date, "
                     "del_ind string",
    "promo_transaction": "srv_accs_id bigint, acct_id bigint, srv_accs_nbr string, promo_id string, "
                         "promo_seq_nbr bigint, promo_sts_cd string, promo_sts_rsn_cd string, "
                         "promo_sts_dt date, promo_eff_dt date, crdt_start_dt date, crdt_start_seq_nbr int, "
                         "nxt_crdt_dt date, promo_end_dt date, promo_amt decimal(18,2), trans_type_cd string, "
                         "trans_sub_type_cd string, trans_tstz timestamp, adj_cnt_nbr int, "
                         "bl_cyc_cnt_nbr int, del_ind string, updt_dt_tm timestamp_ntz, "
                         "load_dt_tm timestamp_ntz",
    "contact_history": "event_id string, ban_hash string, campaign_id string, channel_type string, "
                       "status string, reason_code string, transaction_id string, contact_ts timestamp, "
                       "created_ts timestamp",
}



def _fields(spec: str) -> list[tuple[str, str]]:
    out = []
    for part in spec.split(", "):
        name, dtype = part.strip().split(" ", 1)
        out.append((name, dtype))
    return out


SOURCE_FIELDS = {name: _fields(spec) for name, spec in SOURCE_DDL.items()}

PROMO_ITEM_FIELDS = [
    ("promo_id", "string"), ("promo_seq_nbr", "bigint"), ("phone_number", "string"),
    ("srv_accs_id", "bigint"), ("promo_sts_cd", "string"), ("promo_sts_rsn_cd", "string"),
    ("promo_sts_dt", "date"), ("promo_eff_dt", "date"), ("crdt_start_dt", "date"),
    ("crdt_start_seq_nbr", "int"), ("nxt_crdt_dt", "date"), ("promo_end_dt", "date"),
    ("credit_amount", "decimal(18,2)"), ("applications_applied", "int"), ("total_applications", "int"),
    ("applications_remaining", "int"), ("trans_type_cd", "string"), ("trans_sub_type_cd", "string"),
    ("trans_tstz", "timestamp"), ("promo_update_date", "timestamp_ntz"), ("promo_load_date", "timestamp_ntz"),
]

CREDIT_ITEM_FIELDS = [
    ("promo_id", "string"), ("phone_number", "string"), ("srv_accs_id", "bigint"),
    ("credit_amount", "decimal(18,2)"), ("effective_date", "date"), ("added_date", "date"),
]


def struct_ddl(fields, upper: bool = False) -> str:
    """``struct<a:t, ...>`` text of a field list, optionally with upper-case names."""
    return "struct<" + ",".join(f"{n.upper() if upper else n}:{t}" for n, t in fields) + ">"


PENDING_CANDIDATE_FIELDS = [
    ("ban", "string"), ("acct_id", "bigint"), ("curr_fan_id", "string"), ("platform_handler", "string"),
    ("current_credit_count", "bigint"), ("bill_cycle_id", "int"), ("bill_close_day", "int"),
    ("cg_email", "string"), ("cg_first_nm", "string"), ("cg_phone_nbr", "string"),
    ("cg_profile_slid", "string"), ("cg_fn_ind", "boolean"),
    ("credit_details", f"array<{struct_ddl(CREDIT_ITEM_FIELDS)}>"),
]

PROMO_CANDIDATE_FIELDS = [
    ("ban", "string"), ("acct_id", "bigint"), ("curr_fan_id", "string"), ("bill_sys_geo_id", "int"),
    ("completed_promo_count", "bigint"), ("bill_cycle_id", "int"), ("bill_close_day", "int"),
    ("current_bill_cycle_date", "date"), ("current_bill_month_year", "string"),
    ("current_total_balance_due", "decimal(18,2)"),
    ("cg_email", "string"), ("cg_first_nm", "string"), ("cg_phone_nbr", "string"),
    ("cg_profile_slid", "string"), ("cg_fn_ind", "boolean"),
    ("promo_details", f"array<{struct_ddl(PROMO_ITEM_FIELDS)}>"),
]

ENVELOPE_FIELDS = [
    ("run_id", "string"), ("campaign_id", "string"), ("domain", "string"), ("ban", "string"),
    ("account_id", "string"), ("correlation_id", "string"), ("attempt_count", "int"),
    ("idempotency_key", "string"), ("source_context", "string"), ("manual_run", "boolean"),
]

HISTORY_COLUMNS = ["event_id", "ban_hash", "campaign_id", "channel_type", "status", "reason_code",
                   "transaction_id", "contact_ts", "created_ts"]


def ddl(fields) -> str:
    return ", ".join(f"{n} {t}" for n, t in fields)
