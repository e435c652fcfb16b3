"""Row filters of the nightly extract.

Each function takes conformed source DataFrames and returns the rows one
step of the audience queries keeps. Parameters (extract day, region) are
arguments so the same plan serves every day; filters on stored columns are
plain comparisons that Parquet pushdown can use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billreach.functions.normalize import not_soft_deleted, promo_key, usable_promo_id


def segment_fans(org_hierarchy: DataFrame) -> DataFrame:
    """FANs of qualifying small-business organisation rows, repeats included (for semi-joins).

    Codes compare exactly (case and spaces matter); a FAN qualifies when any
    one of its rows does.
    """
    keep = ((F.col("fincl_lblty_cd") == "CRU") & F.col("rpt_acct_nbr").isNotNull() & F.col("fan_nm").isNotNull()
            & ((F.col("ent_type_cd") == "SBA") | (F.col("mblty_sgmnt_rlp_alt_desc") == "MID-MARKET SMALL")))
    return org_hierarchy.filter(keep).select("fan_id")


def small_business_segment(org_hierarchy: DataFrame) -> DataFrame:
    """Distinct FANs with a qualifying small-business organisation row."""
    return segment_fans(org_hierarchy).distinct()


def promo_id_cleanse(rows: DataFrame, column: str = "promo_id") -> DataFrame:
    """Drop rows without a usable promotion id and add ``promo_key``."""
    return rows.filter(usable_promo_id(column)).withColumn("promo_key", promo_key(column))


def pending_activity_filter(pending_activity: DataFrame, extract_day: dt.date, region: int,
                            last_day: dt.date | None = None) -> DataFrame:
    """First-credit activity of the region added on the extract day (or days up to ``last_day``).

    Load time is not a criterion: rows loaded days after they were added on
    the extract day still count. Repeated rows stay repeated. The day the
    row belongs to is kept as ``extract_day``.
    """
    added = F.col("actvt_add_dt")
    on_day = (added == F.lit(extract_day)) if last_day is None else \
        added.between(F.lit(extract_day), F.lit(last_day))
    rows = pending_activity.filter((F.col("bill_sys_geo_id") == region) & on_day
                                   & (F.col("promo_curr_crdt_cnt_nbr") == 1))
    return promo_id_cleanse(rows).withColumn("extract_day", added)


def soft_delete_filter(rows: DataFrame, column: str = "del_ind") -> DataFrame:
    """Keep rows whose trimmed, upper-cased delete flag is not ``Y``."""
    return rows.filter(not_soft_deleted(column))


def final_application() -> Column:
    """True where an undeleted transaction version records that all of a promotion's credits were applied."""
    applied, total = F.col("adj_cnt_nbr"), F.col("bl_cyc_cnt_nbr")
    return ((total > 0) & (applied == total) & (F.upper(F.trim("promo_sts_cd")) == "F")
            & (F.col("crdt_start_seq_nbr") == 1) & not_soft_deleted("del_ind"))


def completed_promo_filter(promo_transaction: DataFrame, trade_in_ids: DataFrame,
                           extract_day: dt.date, last_day: dt.date | None = None) -> DataFrame:
    """Transaction versions loaded on the extract day that record a final application.

    Loaded in ``[day, day + 1)`` on the bare warehouse time (or up to the
    end of ``last_day``), applied count equal to a positive total, status
    ``F``, first credit start sequence, not soft-deleted, and a trade-in
    promotion. No version is chosen here. The load day is kept as
    ``extract_day``.
    """
    start = dt.datetime.combine(extract_day, dt.time())
    end = dt.datetime.combine(last_day or extract_day, dt.time()) + dt.timedelta(days=1)
    t = promo_transaction.filter(
        (F.col("load_dt_tm") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("load_dt_tm") < F.lit(end).cast("timestamp_ntz")) & final_application())
    t = promo_id_cleanse(t).withColumn("extract_day", F.to_date("load_dt_tm"))
    return t.join(trade_in_ids.select(F.col("cpc_promo_id").alias("promo_key")), "promo_key", "left_semi")


def applications_remaining(latest_versions: DataFrame) -> DataFrame:
    """Add total applications minus applied ones (0 after the completed filter)."""
    return latest_versions.withColumn("applications_remaining",
                                      (F.col("bl_cyc_cnt_nbr") - F.col("adj_cnt_nbr")).cast("int"))



def region_accounts(billing_account: DataFrame, region: int) -> DataFrame:
    return billing_account.filter(F.col("bill_sys_geo_id") == region)


def current_statements(bill_statement: DataFrame) -> DataFrame:
    """Statements flagged current with exactly ``Y``."""
    return bill_statement.filter(F.col("curr_blng_ind") == "Y") \
        .select("acct_id", "bill_sys_geo_id", "bl_cyc_dt", "tot_bal_due_amt")


def wireless_contacts(customer_contact: DataFrame) -> DataFrame:
    """Contact rows of wireless accounts (type compared exactly)."""
    return customer_contact.filter(F.col("account_type") == "WIRELESS")


def current_scope_filter(bill_statement: DataFrame, billing_account: DataFrame, region: int) -> DataFrame:
    """Current statements of the region's accounts, one row per statement."""
    accounts = region_accounts(billing_account, region).select("acct_id", "bill_sys_geo_id")
    return current_statements(bill_statement).join(accounts, ["acct_id", "bill_sys_geo_id"], "left_semi")
