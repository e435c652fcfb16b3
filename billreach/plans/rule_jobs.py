"""Batch jobs of the per-account rules and payloads, each ``(spark, tables_dir)``.

They apply the campaign rules to the audiences of the configured run and
return flat columns, reading payload fields back from the rendered JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billreach.functions.crypto import ban_hash
from billreach.functions.dates import posting_month as posting_month_expr
from billreach.functions.frames import with_value
from billreach.functions.text import email_valid, last4, missing_field_errors
from billreach.operators import payloads as pl
from billreach.operators import rules
from billreach.plans import audience
from billreach.plans.extract_jobs import _src
from billreach.settings import DEFAULT_SETTINGS, PENDING_CREDITS, PROMOTION_EXPIRY, RunSettings


def _pending(spark, tables_dir, settings) -> DataFrame:
    return audience.pending_credits_audience(_src(spark, tables_dir), settings, ordered=False)


def _promo(spark, tables_dir, settings) -> DataFrame:
    return audience.promotion_expiry_audience(_src(spark, tables_dir), settings, ordered=False)


def first_three_items(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The first three credit items of each pending account by position."""
    df = _pending(spark, tables_dir, settings)
    return (df.select("ban", F.explode(rules.first_items(F.col("credit_details"))).alias("s"))
            .select("ban", F.col("s.sequence").alias("sequence"), F.col("s.item.promo_id").alias("promo_id"),
                    F.col("s.item.phone_number").alias("phone_number"),
                    F.col("s.item.credit_amount").alias("credit_amount")))


def account_pseudonymize(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The history key (keyed hash of the stripped BAN) of every account."""
    acct = _src(spark, tables_dir).billing_account
    return acct.select("acct_id", ban_hash("acct_nbr", settings.hash_key).alias("ban_hash"))


def account_profile(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Hashed BAN, FAN and platform of each pending-credits candidate."""
    return rules.account_profile(_pending(spark, tables_dir, settings), settings.hash_key)


def contact_resolve(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Resolved first name, registration, email and phone of each pending candidate."""
    df = rules.contact_resolve(_pending(spark, tables_dir, settings))
    return df.select("ban", "first_name", "online_registered", "email", "phone")


def posting_month(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Posting month of every bill cycle as of the run's day."""
    cyc = _src(spark, tables_dir).bill_cycle
    return cyc.select("bl_cyc_id", "bill_mkt_geo_id",
                      posting_month_expr(F.col("bl_cyc_clos_day"), F.lit(settings.as_of_date)).alias("posting_month"))


def credit_list(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The ``credits`` attribute items of each pending account."""
    df = _pending(spark, tables_dir, settings)
    items = rules.credit_list(df, F.lit(settings.as_of_date))
    return df.select("ban", F.explode(items).alias("c")).select("ban", "c.*")


def promo_list(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The ``promoList`` attribute items of each promotion-expiry account."""
    df = _promo(spark, tables_dir, settings)
    return df.select("ban", F.explode(rules.promo_list()).alias("p")).select("ban", "p.*").dropDuplicates(
        ["ban", "sequence"])


def bill_months(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Current and next bill month labels of each promotion-expiry account."""
    df = rules.bill_months(_promo(spark, tables_dir, settings))
    return df.select("ban", "curr_bill_date", "next_bill_date", "month_label").dropDuplicates(["ban"])


def bill_impact(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Expiring total and estimated next bill of each promotion-expiry account."""
    df = rules.bill_impact(_promo(spark, tables_dir, settings))
    return df.select("ban", "total_expiring_amount", F.col("estimated_next_bill"),
                     "total_expiring_promos").dropDuplicates(["ban"])


def last4_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last four characters of each line's account number and phone."""
    src = _src(spark, tables_dir)
    lines = src.subscription.select("srv_accs_id", "acct_id", "curr_srv_accs_nbr")
    rows = lines.join(src.billing_account.select("acct_id", "acct_nbr"), "acct_id", "left")
    return rows.select("srv_accs_id", last4("acct_nbr").alias("ban_last4"),
                       last4("curr_srv_accs_nbr").alias("line_last4"))


def email_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each contact email is a well-formed address."""
    c = _src(spark, tables_dir).customer_contact
    return c.select("ban", "email_address", email_valid("email_address").alias("valid"))


REQUIRED_CONTACT_FIELDS = ["ban", "first_name", "email_address"]


def required_field_rows(contacts: DataFrame, fields: list[str] = REQUIRED_CONTACT_FIELDS) -> DataFrame:
    errors = missing_field_errors(fields)
    return contacts.withColumn("errors", errors).withColumn("is_valid", F.size("errors") == 0)


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows and quarantined rows of a required-field check."""
    return checked.filter("is_valid"), checked.filter("not is_valid")


def required_field_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered missing-field errors of every contact row; invalid rows are also quarantined.

    The quarantined rows are written to a folder of the run; the result is
    every row with its verdict.
    """
    from billreach.session import scratch_path

    checked = required_field_rows(_src(spark, tables_dir).customer_contact)
    _, quarantined = split_valid(checked)
    quarantined.write.mode("overwrite").parquet(scratch_path(spark, "contact-quarantine"))
    return checked.select("ban", "is_valid", "errors")


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and invalid counts and the ranked error messages of the contact check.

    One aggregation pass yields a row per distinct message (at most one per
    required field) plus the no-error group; the totals and ranks are then
    windows over that handful of rows.
    """
    checked = required_field_rows(_src(spark, tables_dir).customer_contact)
    exploded = checked.select("is_valid", F.posexplode_outer(
        F.when(F.size("errors") > 0, F.col("errors"))).alias("pos", "error"))
    per = exploded.groupBy("error").agg(
        F.count("error").alias("error_count"),
        F.count_if(F.col("is_valid")).alias("_valid"),
        F.count_if(~F.col("is_valid") & (F.col("pos") == 0)).alias("_invalid"))
    whole = Window.partitionBy()
    ranked = per.withColumns({
        "valid_count": F.sum("_valid").over(whole),
        "invalid_count": F.sum("_invalid").over(whole),
        "_any_error": F.max(F.col("error").isNotNull()).over(whole),
    })
    ranked = ranked.filter(F.col("error").isNotNull() | ~F.col("_any_error"))
    rank = F.when(F.col("error").isNotNull(), F.row_number().over(
        Window.orderBy(F.col("error").isNull(), F.col("error_count").desc(), F.col("error").asc())))
    out = ranked.withColumn("rank", rank.cast("int"))
    return out.select("valid_count", "invalid_count", "error",
                      F.when(F.col("error").isNotNull(), F.col("error_count")).alias("error_count"), "rank")


def _resolved_pending(spark, tables_dir, settings) -> DataFrame:
    df = rules.contact_resolve(_pending(spark, tables_dir, settings))
    return df.withColumn("work_key", pl.idempotency_key(settings.run_id, PENDING_CREDITS, F.col("ban"),
                                                        F.col("acct_id")))


def channel_fanout(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Email and SMS channel rows of each pending account with transaction ids."""
    df = pl.channel_fanout(_resolved_pending(spark, tables_dir, settings), F.col("work_key"))
    return df.select("ban", "channel_type", "address", "transaction_id")


def _pending_channel_payloads(spark, tables_dir, settings, channel) -> DataFrame:
    df = pl.channel_fanout(_resolved_pending(spark, tables_dir, settings), F.col("work_key"))
    df = df.filter(F.col("channel_type") == channel)
    return with_value(pl.pending_payloads(df, settings).select("payload"), "v", F.parse_json("payload"))


def _get(path: str, dtype: str = "string") -> Column:
    return F.variant_get(F.col("v"), path, dtype)


def _attrib_value(path: str, name: str, dtype: str = "string") -> Column:
    arr = F.variant_get(F.col("v"), path, "array<struct<name:string,value:variant>>")
    hit = F.filter(arr, lambda a: a["name"] == name)
    return F.try_variant_get(F.element_at(hit, 1)["value"], "$", dtype)


def _attrib_names(path: str) -> Column:
    arr = F.variant_get(F.col("v"), path, "array<struct<name:string>>")
    return F.transform(arr, lambda a: a["name"])


def _attrib_list_size(path: str, name: str) -> Column:
    arr = F.variant_get(F.col("v"), path, "array<struct<name:string,value:variant>>")
    hit = F.element_at(F.filter(arr, lambda a: a["name"] == name), 1)["value"]
    return F.size(F.try_variant_get(hit, "$", "array<variant>")).cast("int")


def pending_email_payload(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Key fields of each rendered pending-credits email payload, read from its JSON."""
    df = _pending_channel_payloads(spark, tables_dir, settings, pl.EMAIL)
    r = "$.event.recipientData[0]"
    a = "$.event.attribData"
    return df.select(
        _get(f"{r}.header.transactionId").alias("transaction_id"),
        _get(f"{r}.notificationOption[0].moc").alias("moc"),
        _get(f"{r}.header.templateId").alias("template_id"),
        _get(f"{r}.emaildata.address.to[0].name").alias("to_name"),
        _get(f"{r}.emaildata.address.to[0].address").alias("to_address"),
        _attrib_names(a).alias("attrib_names"),
        _attrib_value(a, "customerFirstName").alias("customer_first_name"),
        _attrib_value(a, "customerPlatform").alias("customer_platform"),
        _attrib_value(a, "onlineRegistered").alias("online_registered"),
        _attrib_value(a, "banLast4").alias("ban_last4"),
        _attrib_list_size(a, "credits").alias("credit_count"))


def pending_sms_payload(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Key fields of each rendered pending-credits SMS payload, read from its JSON."""
    df = _pending_channel_payloads(spark, tables_dir, settings, pl.SMS)
    r = "$.event.recipientData[0]"
    a = "$.event.attribData"
    return df.select(
        _get(f"{r}.header.transactionId").alias("transaction_id"),
        _get(f"{r}.notificationOption[0].moc").alias("moc"),
        _get(f"{r}.header.templateId").alias("template_id"),
        _get(f"{r}.smsData.details.contactData.phoneNumber.number").alias("phone_number"),
        F.try_variant_get(F.col("v"), f"{r}.header.scenarioName", "string").isNotNull().alias("has_scenario_name"),
        _attrib_names(a).alias("attrib_names"),
        _attrib_value(a, "banLast4").alias("ban_last4"),
        _attrib_list_size(a, "credits").alias("credit_count"))


def _promo_channel_payloads(spark, tables_dir, settings, channel) -> DataFrame:
    df = rules.contact_resolve(audience.promotion_expiry_candidates(_src(spark, tables_dir), settings))
    df = df.withColumn("work_key", pl.idempotency_key(settings.run_id, PROMOTION_EXPIRY, F.col("ban"),
                                                      F.col("acct_id")))
    df = pl.channel_fanout(df, F.col("work_key")).filter(F.col("channel_type") == channel)
    return with_value(pl.promo_payloads(df, settings).select("payload"), "v", F.parse_json("payload"))


def promo_email_payload(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Attributes of each rendered promotion-expiry email payload, read from its JSON."""
    df = _promo_channel_payloads(spark, tables_dir, settings, pl.EMAIL)
    r = "$.event.recipientData[0]"
    a = "$.event.attribData"
    return df.select(
        _get(f"{r}.header.transactionId").alias("transaction_id"),
        _get(f"{r}.header.templateId").alias("template_id"),
        _get(f"{r}.emaildata.address.to[0].address").alias("to_address"),
        _attrib_names(a).alias("attrib_names"),
        _attrib_value(a, "customerPlatform").alias("customer_platform"),
        _attrib_value(a, "currBillDate").alias("curr_bill_date"),
        _attrib_value(a, "nextBillDate").alias("next_bill_date"),
        _attrib_value(a, "currentBillTotal", "double").alias("current_bill_total"),
        _attrib_value(a, "estimatedNextBillTotal", "double").alias("estimated_next_bill_total"),
        _attrib_value(a, "totalExpiringPromos", "bigint").alias("total_expiring_promos"),
        _attrib_value(a, "totalExpiringAmount", "double").alias("total_expiring_amount"),
        _attrib_list_size(a, "promoList").alias("promo_count"))


def promo_sms_payload(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fields of each rendered promotion-expiry SMS payload, read from its JSON."""
    df = _promo_channel_payloads(spark, tables_dir, settings, pl.SMS)
    r = "$.event.recipientData[0]"
    c = f"{r}.smsData.details.contactData"
    return df.select(
        _get(f"{r}.header.transactionId").alias("transaction_id"),
        _get(f"{r}.header.templateId").alias("template_id"),
        _get(f"{c}.phoneNumber.number").alias("phone_number"),
        _get(f"{c}.sysId").alias("sys_id"),
        _get(f"{c}.requestId").alias("request_id"),
        _attrib_names(f"{r}.attribData").alias("recipient_attrib_names"),
        F.try_variant_get(F.col("v"), "$.event.attribData", "variant").isNotNull().alias("has_event_attribs"),
        _attrib_value(f"{r}.attribData", "estimatedNextBillTotal", "double").alias("estimated_next_bill_total"))


def payload_jsonl_sink(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Write every pending-credits channel payload as one JSON line; read the lines back."""
    from billreach.plans.dry_run import read_payload_lines, write_payload_lines
    from billreach.session import scratch_path

    df = pl.channel_fanout(_resolved_pending(spark, tables_dir, settings), F.col("work_key"))
    rendered = pl.pending_payloads(df, settings)
    path = scratch_path(spark, f"payloads-{settings.run_id}")
    write_payload_lines(rendered, path)
    return read_payload_lines(spark, path)
