"""The two campaign audiences: who gets contacted and with which line items.

* Pending credits: small-business accounts of the region whose first
  trade-in credit was added on the extract day.
* Promotion expiry: small-business accounts whose trade-in promotion paid
  its last credit in a version loaded on the extract day.

Both are one lazy plan from the source tables to one row per BAN. The
selective steps (day filter, trade-in semi-join, expiry anti-join) run
before the dimension joins, so the big dimension scans only meet the day's
rows; adaptive execution broadcasts the day's side when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billreach.functions.frames import keep_greatest
from billreach.functions.normalize import numeric_id
from billreach.operators import filters, joins, rollups
from billreach.settings import RunSettings
from billreach.sources.tables import Sources

PENDING_COLUMNS = ["ban", "acct_id", "curr_fan_id", "platform_handler", "current_credit_count", "bill_cycle_id",
                   "bill_close_day", "cg_email", "cg_first_nm", "cg_phone_nbr", "cg_profile_slid", "cg_fn_ind",
                   "credit_details"]

PROMO_COLUMNS = ["ban", "acct_id", "curr_fan_id", "bill_sys_geo_id", "completed_promo_count", "bill_cycle_id",
                 "bill_close_day", "current_bill_cycle_date", "current_bill_month_year",
                 "current_total_balance_due", "cg_email", "cg_first_nm", "cg_phone_nbr", "cg_profile_slid",
                 "cg_fn_ind", "promo_details"]


def clean_pending(src: Sources, settings: RunSettings, last_day=None) -> DataFrame:
    """First trade-in credits of the day (or days up to ``last_day``) that never expired for their line."""
    catalog = joins.trade_in_ids(src.promo_credit_rule)
    rows = filters.pending_activity_filter(src.pending_activity, settings.extract_day, settings.region, last_day)
    rows = joins.trade_in_semi_join(rows, catalog)
    return joins.expired_anti_join(rows, src.promo_history)


def pending_detail(src: Sources, settings: RunSettings, dedupe_dimensions: bool | None = None,
                   last_day=None) -> DataFrame:
    """One row per clean pending credit joined to its line, account, cycle, contact and platform.

    With ``dedupe_dimensions`` contacts are first reduced to one row per
    trimmed BAN and platforms to one per numeric FAN, so repeated dimension
    rows no longer multiply the credits.
    """
    dedupe = settings.dedupe_dimensions if dedupe_dimensions is None else dedupe_dimensions
    detail = joins.pending_account_join(clean_pending(src, settings, last_day), src.subscription, src.billing_account,
                                        src.bill_cycle, settings.region)
    detail = joins.segment_semi_join(detail, filters.segment_fans(src.org_hierarchy))
    contacts = filters.wireless_contacts(src.customer_contact)
    if dedupe:
        contacts = contacts.groupBy(F.trim("ban").alias("ban")).agg(
            *[F.max(c).alias(c) for c in ["email_address", "first_name", "phone_nbr", "profile_slid", "fn_ind"]])
        platform = rollups.platform_consolidate(src.fan_platform)
        detail = joins.contact_left_join(detail, contacts)
        detail = detail.join(platform, F.col("fan_num") == numeric_id("curr_fan_id"), "left")
        return detail.drop("fan_num")
    contacts = contacts.select("ban", "email_address", "first_name", "phone_nbr", "profile_slid", "fn_ind")
    detail = joins.contact_left_join(detail, contacts)
    return joins.platform_left_join(detail, src.fan_platform.select("fan_id", "pltfm_hndlr"))


def pending_credits_audience(src: Sources, settings: RunSettings, ordered: bool = True,
                             dedupe_dimensions: bool | None = None, last_day=None) -> DataFrame:
    """One candidate per BAN with its credit items (ordered by BAN when asked).

    With ``last_day`` the audience of every day from the extract day to it
    is computed in one pass, one row per day and BAN, with ``extract_day``.
    """
    out = rollups.pending_account_rollup(pending_detail(src, settings, dedupe_dimensions, last_day))
    out = out.select(*(["extract_day"] if last_day else []), *PENDING_COLUMNS)
    return out.orderBy("ban") if ordered else out


def latest_completed_versions(src: Sources, settings: RunSettings, last_day=None) -> DataFrame:
    """Newest completed trade-in transaction version per line, promotion and sequence (and day)."""
    catalog = joins.trade_in_ids(src.promo_credit_rule)
    completed = filters.completed_promo_filter(src.promo_transaction, catalog, settings.extract_day, last_day)
    return rollups.latest_transaction_version(completed)


def promo_detail(src: Sources, settings: RunSettings, last_day=None) -> DataFrame:
    """Latest completed versions joined to line, account, cycle and current statement."""
    latest = filters.applications_remaining(latest_completed_versions(src, settings, last_day))
    detail = joins.promo_account_join(latest, src.subscription, src.billing_account, src.bill_cycle,
                                      src.bill_statement, settings.region)
    return joins.segment_semi_join(detail, filters.segment_fans(src.org_hierarchy))


def promotion_expiry_audience(src: Sources, settings: RunSettings, ordered: bool = True,
                              last_day=None) -> DataFrame:
    """One promotion payload per BAN with the consolidated wireless contact.

    Contacts are consolidated per raw BAN text before the join on trimmed
    BAN, so a padded and an unpadded contact BAN both match and the account
    then appears once per matching contact group.
    """
    payload = rollups.promo_account_rollup(promo_detail(src, settings, last_day))
    contacts = rollups.contact_consolidate(filters.wireless_contacts(src.customer_contact))
    contacts = contacts.withColumnRenamed("ban", "_cg_ban")
    out = payload.join(contacts, F.trim("ban") == F.trim("_cg_ban"), "left")
    out = out.select(*(["extract_day"] if last_day else []), *PROMO_COLUMNS)
    return out.orderBy("ban") if ordered else out


def _has_email() -> Column:
    return F.coalesce(F.col("cg_email") != "", F.lit(False)) | F.coalesce(F.col("cg_profile_slid") != "", F.lit(False))


def _has_phone() -> Column:
    return F.coalesce(F.col("cg_phone_nbr") != "", F.lit(False))


def best_contact(df: DataFrame, keys: list[str], first=()) -> DataFrame:
    """One row per key with a usable email and a usable phone wherever any of its rows has one.

    The row with the most channels is kept (then the greatest login, email,
    phone and first name). A channel that it lacks comes from the other rows.
    ``first`` puts other preferences (greater wins) ahead of that rule.
    ``row_channels`` is the number of channels that the kept row had itself.
    """
    order = [*first, _has_email().cast("int") + _has_phone().cast("int"), F.col("cg_profile_slid"), F.col("cg_email"),
             F.col("cg_phone_nbr"), F.col("cg_first_nm")]
    login = F.max(F.when(_has_email(), F.struct("cg_profile_slid", "cg_email"))).alias("_login")
    phone = F.max(F.when(_has_phone(), F.col("cg_phone_nbr"))).alias("_phone")
    out = keep_greatest(df, keys, order, extra=(login, phone))
    from_login = ~_has_email() & F.col("_login").isNotNull()
    return out.withColumns({
        **{c: F.when(from_login, F.col(f"_login.{c}")).otherwise(F.col(c)) for c in ("cg_profile_slid", "cg_email")},
        "cg_phone_nbr": F.when(_has_phone(), F.col("cg_phone_nbr")).otherwise(F.coalesce("_phone", "cg_phone_nbr")),
        "row_channels": _has_email().cast("int") + _has_phone().cast("int"),
    }).drop("_login", "_phone")


def promotion_expiry_candidates(src: Sources, settings: RunSettings, with_channels: bool = False) -> DataFrame:
    """The promotion-expiry audience with one row per BAN, ready for processing.

    Where a padded contact BAN makes the audience repeat an account, its
    contact groups become one on the contacts side, before the join, so the large payload rows are not shuffled again.
    ``with_channels`` adds ``row_channels``, the largest number of channels that one of the groups has.
    """
    payload = rollups.promo_account_rollup(promo_detail(src, settings))
    contacts = rollups.contact_consolidate(filters.wireless_contacts(src.customer_contact))
    contacts = contacts.withColumn("_cg_key", F.trim("ban")).drop("ban")
    best = best_contact(contacts, ["_cg_key"])
    out = payload.join(best, F.trim("ban") == F.col("_cg_key"), "left")
    return out.select(*PROMO_COLUMNS, *([F.coalesce("row_channels", F.lit(0)).alias("row_channels")] if with_channels else []))


def one_row_per_ban(candidates: DataFrame, keys: tuple[str, ...] = ("ban",), first=()) -> DataFrame:
    """One candidate per BAN where a padded contact BAN repeated the account.

    See :func:`best_contact`. ``keys`` may name another grouping key (a work
    message's idempotency key).
    """
    return best_contact(candidates, list(keys), first).select(*candidates.columns)
