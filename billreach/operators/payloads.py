"""Channel fan-out and gateway payloads.

Each account yields zero to two channel rows (email when an address
resolves, SMS when a phone does). Payloads are nested structs rendered with
``to_json``; attribute values mix text, numbers and lists, so they are
carried as variants. Ids are derived from the run's keys, never random, so
a rerun renders the same payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billreach.functions.text import last4
from billreach.operators.rules import bill_impact, bill_months, credit_list, promo_list
from billreach.settings import PENDING_CREDITS, PROMOTION_EXPIRY, RunSettings

EMAIL = "EMAIL"
SMS = "SMS"

PENDING_ATTRIBUTES = ["customerFirstName", "customerPlatform", "onlineRegistered", "banLast4", "credits"]
PROMO_ATTRIBUTES = ["customerFirstName", "customerPlatform", "onlineRegistered", "banLast4", "currBillDate",
                    "nextBillDate", "currentBillTotal", "estimatedNextBillTotal", "totalExpiringPromos",
                    "totalExpiringAmount", "promoList"]


def idempotency_key(run_id: Column | str, campaign_id: str, ban: Column, account_id: Column) -> Column:
    """``<run>:<campaign>:<ban>``, with the account id when the BAN is empty."""
    run = F.lit(run_id) if isinstance(run_id, str) else run_id
    who = F.when(F.coalesce(ban, F.lit("")) == "", F.coalesce(account_id.cast("string"), F.lit(""))).otherwise(ban)
    return F.concat_ws(":", run, F.lit(campaign_id), who)


def channel_fanout(resolved: DataFrame, key: Column) -> DataFrame:
    """One row per account and available channel with its transaction id."""
    options = F.array(
        F.struct(F.lit(EMAIL).alias("channel_type"), F.col("email").alias("address"),
                 F.concat(key, F.lit("-email")).alias("transaction_id")),
        F.struct(F.lit(SMS).alias("channel_type"), F.col("phone").alias("address"),
                 F.concat(key, F.lit("-sms")).alias("transaction_id")))
    chosen = F.filter(options, lambda o: o["address"].isNotNull())
    return resolved.withColumn("_channel", F.explode(chosen)).select(
        "*", "_channel.channel_type", "_channel.address", "_channel.transaction_id").drop("_channel")


def _attrib(name: str, value: Column, is_list: bool = False) -> Column:
    v = F.to_variant_object(value) if is_list else value.cast("variant")
    return F.struct(F.lit(name).alias("name"), v.alias("value"))


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def _email_block(settings: RunSettings, subject: str) -> Column:
    t = settings.templates
    return F.struct(
        F.lit(subject).alias("subject"),
        F.struct(
            F.array(F.struct(F.col("first_name").alias("name"), F.col("address").alias("address"))).alias("to"),
            _empty_strings().alias("cc"), _empty_strings().alias("bcc"),
            F.struct(F.lit(t.from_name).alias("name"), F.lit(t.from_address).alias("address")).alias("from"),
            F.struct(F.lit("").alias("address")).alias("replyTo"),
        ).alias("address"))


def _registered_flag() -> Column:
    return F.when(F.col("online_registered"), F.lit("Y")).otherwise(F.lit("N"))


def pending_attributes(df: DataFrame, settings: RunSettings) -> Column:
    """Event attributes of the pending-credits payload, in template order."""
    t = settings.templates
    platform = F.coalesce(F.nullif(F.col("platform_handler"), F.lit("")), F.lit(t.default_platform))
    credits = credit_list(df, F.lit(settings.as_of_date))
    return F.array(
        _attrib("customerFirstName", F.col("first_name")),
        _attrib("customerPlatform", platform),
        _attrib("onlineRegistered", _registered_flag()),
        _attrib("banLast4", last4("ban")),
        _attrib("credits", credits, is_list=True),
    )


def pending_payloads(channels: DataFrame, settings: RunSettings) -> DataFrame:
    """Add the rendered pending-credits payload JSON of each channel row."""
    t = settings.templates
    attribs = pending_attributes(channels, settings)
    email_header = F.struct(F.lit(t.source).alias("source"), F.lit(t.pending_template).alias("templateId"),
                            F.lit("").alias("scenarioName"), F.col("transaction_id").alias("transactionId"),
                            F.lit(t.mechid).alias("mechid"))
    sms_header = F.struct(F.lit(t.source).alias("source"), F.lit(t.pending_template).alias("templateId"),
                          F.col("transaction_id").alias("transactionId"), F.lit(t.mechid).alias("mechid"))
    email = F.struct(F.struct(F.array(F.struct(
        email_header.alias("header"),
        F.array(F.struct(F.lit("email").alias("moc"))).alias("notificationOption"),
        _email_block(settings, t.pending_subject).alias("emaildata"))).alias("recipientData"),
        attribs.alias("attribData")).alias("event"))
    sms = F.struct(F.struct(F.array(F.struct(
        sms_header.alias("header"),
        F.array(F.struct(F.lit("sms").alias("moc"))).alias("notificationOption"),
        F.struct(F.struct(F.struct(F.struct(F.col("address").alias("number")).alias("phoneNumber"))
                          .alias("contactData")).alias("details")).alias("smsData"))).alias("recipientData"),
        attribs.alias("attribData")).alias("event"))
    payload = F.when(F.col("channel_type") == EMAIL, F.to_json(email)).otherwise(F.to_json(sms))
    return channels.withColumn("payload", payload)


def promo_attributes(settings: RunSettings) -> Column:
    """The eleven promotion-expiry attributes, in template order."""
    balance = F.coalesce(F.col("current_total_balance_due"), F.lit(0)).cast("double")
    values = {
        "customerFirstName": _attrib("customerFirstName", F.col("first_name")),
        "customerPlatform": _attrib("customerPlatform", F.lit("")),
        "onlineRegistered": _attrib("onlineRegistered", _registered_flag()),
        "banLast4": _attrib("banLast4", last4("ban")),
        "currBillDate": _attrib("currBillDate", F.col("curr_bill_date")),
        "nextBillDate": _attrib("nextBillDate", F.col("next_bill_date")),
        "currentBillTotal": _attrib("currentBillTotal", balance),
        "estimatedNextBillTotal": _attrib("estimatedNextBillTotal", F.col("estimated_next_bill").cast("double")),
        "totalExpiringPromos": _attrib("totalExpiringPromos", F.col("total_expiring_promos")),
        "totalExpiringAmount": _attrib("totalExpiringAmount", F.col("total_expiring_amount").cast("double")),
        "promoList": _attrib("promoList", promo_list(), is_list=True),
    }
    return F.array(*[values[n] for n in PROMO_ATTRIBUTES])


def request_suffix(transaction_id: Column) -> Column:
    """A uuid-shaped suffix derived from the transaction id (same on every rerun)."""
    h = F.sha2(transaction_id, 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def promo_payloads(channels: DataFrame, settings: RunSettings) -> DataFrame:
    """Add the rendered promotion-expiry payload JSON of each channel row.

    The SMS form carries the attributes inside its recipient and adds a
    system id and a request id to the contact data.
    """
    t = settings.templates
    df = bill_impact(bill_months(channels))
    attribs = promo_attributes(settings)

    def header(template: str) -> Column:
        return F.struct(F.lit(t.source).alias("source"), F.lit(template).alias("templateId"),
                        F.lit(t.promo_scenario).alias("scenarioName"),
                        F.col("transaction_id").alias("transactionId"))

    email = F.struct(F.struct(F.array(F.struct(
        header(t.promo_template).alias("header"),
        F.array(F.struct(F.lit("email").alias("moc"))).alias("notificationOption"),
        _email_block(settings, t.promo_subject).alias("emaildata"))).alias("recipientData"),
        attribs.alias("attribData")).alias("event"))
    contact = F.struct(F.struct(F.col("address").alias("number")).alias("phoneNumber"),
                       F.lit(t.sys_id).alias("sysId"),
                       F.concat(F.col("transaction_id"), F.lit("-req-"), request_suffix(F.col("transaction_id")))
                       .alias("requestId"))
    sms = F.struct(F.struct(F.array(F.struct(
        header(t.promo_sms_template).alias("header"),
        F.array(F.struct(F.lit("sms").alias("moc"))).alias("notificationOption"),
        F.struct(F.struct(contact.alias("contactData")).alias("details")).alias("smsData"),
        attribs.alias("attribData"))).alias("recipientData")).alias("event"))
    payload = F.when(F.col("channel_type") == EMAIL, F.to_json(email)).otherwise(F.to_json(sms))
    return df.withColumn("payload", payload)


def campaign_payloads(channels: DataFrame, campaign_id: str, settings: RunSettings) -> DataFrame:
    if campaign_id == PENDING_CREDITS:
        return pending_payloads(channels, settings)
    if campaign_id == PROMOTION_EXPIRY:
        return promo_payloads(channels, settings)
    raise ValueError(f"no payload template for campaign {campaign_id}")
