"""Batch jobs of the nightly extract, each a function of ``(spark, tables_dir)``.

Every job reads the source tables under ``tables_dir`` and returns a lazy
DataFrame; nothing is collected. Run parameters come from ``settings``
(default: the configured nightly run).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billreach.functions.normalize import promo_key
from billreach.operators import filters, joins, rollups
from billreach.plans import audience
from billreach.session import prepare
from billreach.settings import DEFAULT_SETTINGS, PENDING_CREDITS, PROMOTION_EXPIRY, RunSettings
from billreach.sources.tables import Sources


def _src(spark: SparkSession, tables_dir: str) -> Sources:
    return Sources(prepare(spark), tables_dir)


def small_business_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct FANs of small-business organisations."""
    return filters.small_business_segment(_src(spark, tables_dir).org_hierarchy)


def promo_id_cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending activity with a usable promotion id and its match key."""
    rows = filters.promo_id_cleanse(_src(spark, tables_dir).pending_activity)
    return rows.select("srv_accs_id", "promo_id", "actvt_add_dt", "actvt_amt", "promo_key")


def pending_activity_filter(spark: SparkSession, tables_dir: str,
                            settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """First-credit activity of the region added on the extract day."""
    rows = filters.pending_activity_filter(_src(spark, tables_dir).pending_activity, settings.extract_day,
                                           settings.region)
    return rows.select("srv_accs_id", "bill_sys_geo_id", "actvt_seq_nbr", "actvt_amt", "actvt_eff_dt",
                       "actvt_add_dt", "promo_id", "promo_key")


def completed_promo_filter(spark: SparkSession, tables_dir: str,
                           settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Transaction versions of the day that record a trade-in promotion's final application."""
    src = _src(spark, tables_dir)
    rows = filters.completed_promo_filter(src.promo_transaction, joins.trade_in_ids(src.promo_credit_rule),
                                          settings.extract_day)
    return rows.select("srv_accs_id", "acct_id", "promo_key", "promo_seq_nbr", "adj_cnt_nbr", "bl_cyc_cnt_nbr",
                       "promo_amt", "updt_dt_tm", "load_dt_tm")


def soft_delete_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotion history rows that are not soft-deleted."""
    return filters.soft_delete_filter(_src(spark, tables_dir).promo_history)


def current_scope_filter(spark: SparkSession, tables_dir: str,
                         settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Current statements of the region's accounts."""
    src = _src(spark, tables_dir)
    return filters.current_scope_filter(src.bill_statement, src.billing_account, settings.region)


def latest_transaction_version(spark: SparkSession, tables_dir: str,
                               settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Newest completed version per line, promotion and sequence."""
    rows = audience.latest_completed_versions(_src(spark, tables_dir), settings)
    return rows.select("srv_accs_id", "promo_key", "promo_seq_nbr", "acct_id", "promo_amt", "updt_dt_tm",
                       "load_dt_tm", "trans_tstz")


def applications_remaining(spark: SparkSession, tables_dir: str,
                           settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Remaining applications of each latest completed version."""
    rows = filters.applications_remaining(audience.latest_completed_versions(_src(spark, tables_dir), settings))
    return rows.select("srv_accs_id", "promo_key", "promo_seq_nbr", "applications_remaining")


def trade_in_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct normalised external ids of trade-in promotions."""
    return joins.trade_in_catalog(_src(spark, tables_dir).promo_credit_rule)


def trade_in_semi_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending activity whose normalised promotion id is a trade-in id."""
    src = _src(spark, tables_dir)
    rows = src.pending_activity.withColumn("promo_key", promo_key("promo_id"))
    rows = joins.trade_in_semi_join(rows, joins.trade_in_ids(src.promo_credit_rule))
    return rows.select("srv_accs_id", "promo_id", "promo_key")


def expired_anti_join(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The day's first trade-in credits whose line and promotion never expired."""
    rows = audience.clean_pending(_src(spark, tables_dir), settings)
    return rows.select("srv_accs_id", "promo_key", "actvt_amt")


def pending_account_join(spark: SparkSession, tables_dir: str,
                         settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Clean pending credits with their line, account and bill cycle."""
    src = _src(spark, tables_dir)
    rows = joins.pending_account_join(audience.clean_pending(src, settings), src.subscription, src.billing_account,
                                      src.bill_cycle, settings.region)
    return rows.select(F.col("acct_nbr").alias("ban"), "acct_id", "srv_accs_id",
                       F.col("curr_srv_accs_nbr").alias("phone_number"), "curr_fan_id", "promo_id",
                       F.col("actvt_amt").alias("credit_amount"), F.col("bl_cyc_id").alias("bill_cycle_id"),
                       F.col("bl_cyc_clos_day").alias("bill_close_day"))


def promo_account_join(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Latest completed versions with line, account, cycle and current statement."""
    src = _src(spark, tables_dir)
    latest = audience.latest_completed_versions(src, settings)
    rows = joins.promo_account_join(latest, src.subscription, src.billing_account, src.bill_cycle,
                                    src.bill_statement, settings.region)
    return rows.select(F.col("acct_nbr").alias("ban"), "srv_accs_id", F.col("srv_accs_nbr").alias("phone_number"),
                       "promo_seq_nbr", F.col("bl_cyc_dt").alias("current_bill_cycle_date"),
                       F.col("tot_bal_due_amt").alias("current_total_balance_due"),
                       F.col("bl_cyc_clos_day").alias("bill_close_day"))


def contact_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account with its wireless contact rows on trimmed BAN."""
    src = _src(spark, tables_dir)
    contacts = filters.wireless_contacts(src.customer_contact).drop("account_type")
    rows = joins.contact_left_join(src.billing_account.select("acct_id", "acct_nbr"), contacts)
    return rows.select("acct_id", "acct_nbr", "email_address", "first_name", "phone_nbr", "profile_slid", "fn_ind")


def platform_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with the platform handlers of its numeric FAN."""
    src = _src(spark, tables_dir)
    rows = joins.platform_left_join(src.subscription.select("srv_accs_id", "curr_fan_id"),
                                    src.fan_platform.select("fan_id", "pltfm_hndlr"))
    return rows.select("srv_accs_id", "curr_fan_id", "pltfm_hndlr")


def segment_semi_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose numeric FAN belongs to the small-business segment."""
    src = _src(spark, tables_dir)
    rows = joins.segment_semi_join(src.subscription.select("srv_accs_id", "curr_fan_id"),
                                   filters.segment_fans(src.org_hierarchy))
    return rows


def contact_consolidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One consolidated wireless contact per raw BAN text."""
    return rollups.contact_consolidate(filters.wireless_contacts(_src(spark, tables_dir).customer_contact))


def pending_credits_audience(spark: SparkSession, tables_dir: str,
                             settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Small-business accounts with a first trade-in credit pending, one row per BAN."""
    return audience.pending_credits_audience(_src(spark, tables_dir), settings)


def pending_credits_audience_deduped(spark: SparkSession, tables_dir: str,
                                     settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The pending audience with contact and platform rows consolidated before joining."""
    out = audience.pending_credits_audience(_src(spark, tables_dir), settings, dedupe_dimensions=True)
    return out.select("ban", "current_credit_count", "cg_email", "platform_handler", "credit_details")


def promotion_expiry_audience(spark: SparkSession, tables_dir: str,
                              settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Small-business accounts whose trade-in promotion paid its last credit."""
    return audience.promotion_expiry_audience(_src(spark, tables_dir), settings)


def audience_sort_limit(spark: SparkSession, tables_dir: str, limit: int = 25,
                        settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Preview of the pending audience in BAN order: the first ``limit`` rows, 0 for all."""
    out = audience.pending_credits_audience(_src(spark, tables_dir), settings, ordered=True)
    out = out.select("ban", "acct_id", "current_credit_count")
    return out.limit(limit) if limit else out


def audience_backfill(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2026, 9, 1),
                      last_day: dt.date = dt.date(2026, 9, 15),
                      settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Both audiences for every extract day of a range, one row per day, campaign and BAN.

    One pass per campaign: the day filter becomes a range, the row's own
    day is carried as ``extract_day``, and version choice and rollups are
    keyed by it, so each day's rows are computed exactly as that day alone
    and the sources are scanned once for the whole range.
    """
    src = _src(spark, tables_dir)
    s = settings.with_day(first_day)
    pending = audience.pending_credits_audience(src, s, ordered=False, last_day=last_day)
    promo = audience.promotion_expiry_audience(src, s, ordered=False, last_day=last_day)
    out = (pending.select("extract_day", F.lit(PENDING_CREDITS).alias("campaign_id"), "ban",
                          F.size("credit_details").cast("int").alias("item_count"))
           .unionByName(promo.select("extract_day", F.lit(PROMOTION_EXPIRY).alias("campaign_id"), "ban",
                                     F.size("promo_details").cast("int").alias("item_count"))))
    return out.dropDuplicates(["extract_day", "campaign_id", "ban"])


def pending_account_rollup(spark: SparkSession, tables_dir: str,
                           settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The per-BAN rollup of the day's pending-credit detail, before any ordering of rows."""
    out = rollups.pending_account_rollup(audience.pending_detail(_src(spark, tables_dir), settings))
    return out.select(*audience.PENDING_COLUMNS)


def promo_account_rollup(spark: SparkSession, tables_dir: str,
                         settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The per-BAN promotion payload of the day, before contacts are attached: one row per BAN."""
    out = rollups.promo_account_rollup(audience.promo_detail(_src(spark, tables_dir), settings))
    return out.select(*[c for c in audience.PROMO_COLUMNS if not c.startswith("cg_")])
