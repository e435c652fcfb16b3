"""Joins of the nightly extract.

All joins are equi-joins, some on computed keys (trimmed BAN, numeric FAN,
normalised promotion id). Strategy is left to the planner: dimension sides
below the broadcast threshold are broadcast, larger ones sort-merge, and
adaptive execution converts to broadcast or splits skewed partitions from
runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billreach.functions.normalize import not_soft_deleted, numeric_id, promo_key


def trade_in_ids(promo_credit_rule: DataFrame) -> DataFrame:
    """Normalised external ids of trade-in promotion rules, repeats included.

    The rule table repeats the promotion attributes on each rule, so the
    promotion-to-rule join of the warehouse is a filter here. Semi-joins
    take this form directly: repeats never multiply their rows, so no
    distinct (and no shuffle) is needed in front of them.
    """
    r = promo_credit_rule.filter((F.col("promo_trade_req_ind") == "Y") & (F.col("promo_sub_type_cd") == "T")
                                 & F.col("cpc_promo_id").isNotNull())
    return r.select(promo_key("cpc_promo_id").alias("cpc_promo_id"))


def trade_in_catalog(promo_credit_rule: DataFrame) -> DataFrame:
    """Distinct normalised external ids of trade-in promotion rules."""
    return trade_in_ids(promo_credit_rule).distinct()


def trade_in_semi_join(rows: DataFrame, catalog: DataFrame, key: str = "promo_key") -> DataFrame:
    """Keep rows whose normalised promotion id is a trade-in id (never multiplies rows)."""
    return rows.join(catalog.select(F.col("cpc_promo_id").alias(key)), key, "left_semi")


def expired_pairs(promo_history: DataFrame, *others: str) -> DataFrame:
    """Line and promotion pairs that ever had an undeleted expired status, with any ``others`` of its columns."""
    h = promo_history.filter((F.upper(F.trim("promo_sts_cd")) == "E") & not_soft_deleted("del_ind"))
    return h.select("srv_accs_id", promo_key("promo_id").alias("promo_key"), *others)


def expired_anti_join(rows: DataFrame, promo_history: DataFrame) -> DataFrame:
    """Drop rows whose line and promotion ever expired.

    The history is first reduced to the rows' own keys. Spark can broadcast the
    keys for that, or filter the history by them before a shuffle, neither of
    which an anti-join allows.
    """
    keys = ["srv_accs_id", "promo_key"]
    expired = expired_pairs(promo_history).join(rows.select(*[F.col(k).alias(f"_{k}") for k in keys]),
                                                [F.col(k) == F.col(f"_{k}") for k in keys], "left_semi")
    return rows.join(expired, keys, "left_anti")


def pending_account_join(clean_pending: DataFrame, subscription: DataFrame, billing_account: DataFrame,
                         bill_cycle: DataFrame, region: int) -> DataFrame:
    """Inner chain line -> account -> bill cycle for clean pending credits."""
    subs = subscription.filter(F.col("bill_sys_geo_id") == region).select(
        "srv_accs_id", "bill_sys_geo_id", "acct_id", "curr_srv_accs_nbr", "curr_fan_id", "bl_cyc_id")
    accts = billing_account.filter(F.col("bill_sys_geo_id") == region).select(
        "acct_id", "bill_sys_geo_id", "acct_nbr", "bill_mkt_geo_id")
    cycles = bill_cycle.select("bl_cyc_id", "bill_mkt_geo_id", "bl_cyc_clos_day")
    return (clean_pending.join(subs, ["srv_accs_id", "bill_sys_geo_id"])
            .join(accts, ["acct_id", "bill_sys_geo_id"])
            .join(cycles, ["bl_cyc_id", "bill_mkt_geo_id"]))


def promo_account_join(completed: DataFrame, subscription: DataFrame, billing_account: DataFrame,
                       bill_cycle: DataFrame, bill_statement: DataFrame, region: int) -> DataFrame:
    """Inner chain line (on line and account) -> account -> cycle -> current statement.

    A transaction whose account is not its line's drops out, and so does an
    account without a current statement; two current statements give two rows.
    """
    subs = subscription.filter(F.col("bill_sys_geo_id") == region).select(
        "srv_accs_id", "acct_id", "bill_sys_geo_id", "curr_fan_id", "bl_cyc_id")
    accts = billing_account.select("acct_id", "bill_sys_geo_id", "acct_nbr", "bill_mkt_geo_id") \
        .filter(F.col("bill_sys_geo_id") == region)
    cycles = bill_cycle.select("bl_cyc_id", "bill_mkt_geo_id", "bl_cyc_clos_day")
    stmts = bill_statement.filter(F.col("curr_blng_ind") == "Y").select(
        "acct_id", "bill_sys_geo_id", "bl_cyc_dt", "tot_bal_due_amt")
    return (completed.join(subs, ["srv_accs_id", "acct_id"])
            .join(accts, ["acct_id", "bill_sys_geo_id"])
            .join(cycles, ["bl_cyc_id", "bill_mkt_geo_id"])
            .join(stmts, ["acct_id", "bill_sys_geo_id"]))


def segment_semi_join(rows: DataFrame, segment: DataFrame, fan_column: str = "curr_fan_id") -> DataFrame:
    """Keep rows whose FAN text, read as a number, is a small-business FAN."""
    seg = segment.select(F.col("fan_id").cast("decimal(38,0)").alias("_seg_fan"))
    return rows.join(seg, numeric_id(fan_column) == F.col("_seg_fan"), "left_semi")


def contact_left_join(rows: DataFrame, contacts: DataFrame, ban_column: str = "acct_nbr",
                      contact_ban: str = "ban") -> DataFrame:
    """Attach contact rows on trimmed BAN; rows without a contact keep nulls."""
    c = contacts.withColumn("_contact_ban", F.trim(contact_ban)).drop(contact_ban)
    return rows.join(c, F.trim(F.col(ban_column)) == F.col("_contact_ban"), "left").drop("_contact_ban")


def platform_left_join(rows: DataFrame, fan_platform: DataFrame, fan_column: str = "curr_fan_id") -> DataFrame:
    """Attach platform handlers comparing FAN texts as numbers; non-numbers match nothing."""
    p = fan_platform.select(numeric_id("fan_id").alias("_platform_fan"), "pltfm_hndlr") \
        .filter(F.col("_platform_fan").isNotNull())
    return rows.join(p, numeric_id(fan_column) == F.col("_platform_fan"), "left").drop("_platform_fan")
