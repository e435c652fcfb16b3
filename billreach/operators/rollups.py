"""Per-account rollups, version selection and contact consolidation.

Rollups group by the raw BAN with partial (map-side) aggregation; each
scalar is an independent MAX, so values may come from different rows, as
in the warehouse queries. Item arrays are sorted on explicit keys with
nulls last, so the first items of a list are fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billreach.functions.normalize import numeric_id


def _day_key(df: DataFrame) -> list[str]:
    """``extract_day`` when the rows carry it, so several days roll up in one pass."""
    return ["extract_day"] if "extract_day" in df.columns else []


def _sorted_items(fields: list[tuple[str, Column]], keys: list[str]) -> Column:
    """Array of item structs ``fields`` ordered by ``keys`` ascending with nulls last.

    Each value is carried once: the key fields come first, each behind its
    null flag (false sorts first), then the other fields in item order, so
    rows equal on every key are ordered by the rest and the order is total.
    After the sort each element is rebuilt in item order.
    """
    by_name = dict(fields)
    rest = [n for n, _ in fields if n not in keys]
    parts = []
    for i, k in enumerate(keys):
        parts += [by_name[k].isNull().alias(f"_n{i}"), by_name[k].alias(k)]
    parts += [by_name[n].alias(n) for n in rest]
    ordered = F.sort_array(F.collect_list(F.struct(*parts)))
    return F.transform(ordered, lambda x: F.struct(*[x[n].alias(n) for n, _ in fields]))


def pending_account_rollup(detail: DataFrame) -> DataFrame:
    """One candidate per BAN: row count, independent MAXes and the credit items."""
    item = [("promo_id", F.col("promo_id")), ("phone_number", F.col("curr_srv_accs_nbr")),
            ("srv_accs_id", F.col("srv_accs_id")), ("credit_amount", F.col("actvt_amt")),
            ("effective_date", F.col("actvt_eff_dt")), ("added_date", F.col("actvt_add_dt"))]
    keys = ["phone_number", "promo_id", "srv_accs_id", "credit_amount", "effective_date", "added_date"]
    return detail.groupBy(*_day_key(detail), F.col("acct_nbr").alias("ban")).agg(
        F.max("acct_id").alias("acct_id"),
        F.max("curr_fan_id").alias("curr_fan_id"),
        F.max("pltfm_hndlr").alias("platform_handler"),
        F.count(F.lit(1)).alias("current_credit_count"),
        F.max("bl_cyc_id").alias("bill_cycle_id"),
        F.max("bl_cyc_clos_day").alias("bill_close_day"),
        F.max("email_address").alias("cg_email"),
        F.max("first_name").alias("cg_first_nm"),
        F.max("phone_nbr").alias("cg_phone_nbr"),
        F.max("profile_slid").alias("cg_profile_slid"),
        F.max("fn_ind").alias("cg_fn_ind"),
        _sorted_items(item, keys).alias("credit_details"),
    )


PROMO_ITEM_COLUMNS = [
    ("promo_id", "promo_id"), ("promo_seq_nbr", "promo_seq_nbr"), ("phone_number", "srv_accs_nbr"),
    ("srv_accs_id", "srv_accs_id"), ("promo_sts_cd", "promo_sts_cd"), ("promo_sts_rsn_cd", "promo_sts_rsn_cd"),
    ("promo_sts_dt", "promo_sts_dt"), ("promo_eff_dt", "promo_eff_dt"), ("crdt_start_dt", "crdt_start_dt"),
    ("crdt_start_seq_nbr", "crdt_start_seq_nbr"), ("nxt_crdt_dt", "nxt_crdt_dt"), ("promo_end_dt", "promo_end_dt"),
    ("credit_amount", "promo_amt"), ("applications_applied", "adj_cnt_nbr"),
    ("total_applications", "bl_cyc_cnt_nbr"), ("applications_remaining", "applications_remaining"),
    ("trans_type_cd", "trans_type_cd"), ("trans_sub_type_cd", "trans_sub_type_cd"), ("trans_tstz", "trans_tstz"),
    ("promo_update_date", "updt_dt_tm"), ("promo_load_date", "load_dt_tm"),
]


def promo_account_rollup(detail: DataFrame) -> DataFrame:
    """One promotion payload per BAN, items ordered by phone, promotion id and sequence."""
    item = [(name, F.col(src)) for name, src in PROMO_ITEM_COLUMNS]
    keys = ["phone_number", "promo_id", "promo_seq_nbr", "srv_accs_id", "credit_amount", "promo_update_date"]
    return detail.groupBy(*_day_key(detail), F.col("acct_nbr").alias("ban")).agg(
        F.max("acct_id").alias("acct_id"),
        F.max("curr_fan_id").alias("curr_fan_id"),
        F.max("bill_sys_geo_id").alias("bill_sys_geo_id"),
        F.count(F.lit(1)).alias("completed_promo_count"),
        F.max("bl_cyc_id").alias("bill_cycle_id"),
        F.max("bl_cyc_clos_day").alias("bill_close_day"),
        F.max("bl_cyc_dt").alias("current_bill_cycle_date"),
        F.max(F.date_format("bl_cyc_dt", "MMM yyyy")).alias("current_bill_month_year"),
        F.max("tot_bal_due_amt").alias("current_total_balance_due"),
        _sorted_items(item, keys).alias("promo_details"),
    )


def contact_consolidate(contacts: DataFrame) -> DataFrame:
    """One contact per raw BAN text: the MAX of each field over its distinct rows.

    A maximum is the same over distinct rows and over rows with repeats, so
    no separate distinct step (and shuffle) runs before the aggregate.
    """
    d = contacts.select("ban", "email_address", "first_name", "phone_nbr", "profile_slid", "fn_ind")
    return d.groupBy("ban").agg(
        F.max("email_address").alias("cg_email"),
        F.max("first_name").alias("cg_first_nm"),
        F.max("phone_nbr").alias("cg_phone_nbr"),
        F.max("profile_slid").alias("cg_profile_slid"),
        F.max("fn_ind").alias("cg_fn_ind"),
    )


def platform_consolidate(fan_platform: DataFrame) -> DataFrame:
    """One platform handler per numeric FAN (the MAX handler)."""
    return (fan_platform.select(numeric_id("fan_id").alias("fan_num"), "pltfm_hndlr")
            .filter(F.col("fan_num").isNotNull())
            .groupBy("fan_num").agg(F.max("pltfm_hndlr").alias("pltfm_hndlr")))


def latest_transaction_version(completed: DataFrame) -> DataFrame:
    """The newest version per line, normalised promotion and sequence.

    Newest by update, load and zone time, a null ranking above any value;
    remaining ties go to the greatest amount, then account id. Planned as a
    window group limit, so each partition keeps one row per key before the
    rows are sorted.
    """
    w = Window.partitionBy(*_day_key(completed), "srv_accs_id", "promo_key", "promo_seq_nbr").orderBy(
        F.col("updt_dt_tm").desc_nulls_first(), F.col("load_dt_tm").desc_nulls_first(),
        F.col("trans_tstz").desc_nulls_first(), F.col("promo_amt").desc_nulls_last(),
        F.col("acct_id").desc_nulls_last())
    return completed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
