"""Contact history: suppression lookups, derived events and the append sink.

History is append-only and keyed by the account pseudonym. Suppression
reduces it to the latest qualifying contact per campaign and account
(a map-side partial aggregate, so a hot account costs one row per task)
before joining it to the work, so the join side is one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billreach.functions.crypto import ban_hash, is_hex_digest
from billreach.operators.rules import SUPPRESSION_REASON_DEFAULT

CONTACTED = "CONTACTED"
SUPPRESSED = "SUPPRESSED"
EXCLUDED = "EXCLUDED"
FAILED = "FAILED"
HISTORY_STATUSES = [CONTACTED, SUPPRESSED, EXCLUDED, FAILED]
CHANNELS = ["EMAIL", "SMS"]

HISTORY_COLUMNS = ["event_id", "ban_hash", "campaign_id", "channel_type", "status", "reason_code",
                   "transaction_id", "contact_ts", "created_ts"]


def _ts(value: dt.datetime | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")).cast("timestamp")


def latest_contact(history: DataFrame, status: str = CONTACTED) -> DataFrame:
    """Most recent event of a status per campaign and account; ties to the greatest event id."""
    h = history.filter(F.col("status") == status)
    best = F.max(F.struct("contact_ts", "event_id", "reason_code", "channel_type"))
    return h.groupBy("campaign_id", "ban_hash").agg(best.alias("b")).select(
        "campaign_id", "ban_hash", "b.event_id", "b.contact_ts", "b.reason_code", "b.channel_type")


def work_key_of(transaction_id: str) -> Column:
    """The key of the work that a channel's transaction id belongs to."""
    return F.regexp_replace(transaction_id, "-(email|sms)$", "")


def recent_contacts(history: DataFrame, campaign_id: str, as_of: dt.datetime | Column, window_days: int) -> DataFrame:
    """Per account the CONTACTED events of one campaign at or after ``as_of`` minus the window.

    There is no upper bound: contacts stamped after ``as_of`` also count. Each
    work item counts with its latest contact; ``work`` names it for events
    that a run derived here, and is null for all others.
    """
    since = _ts(as_of) - F.make_dt_interval(F.lit(window_days))
    h = history.filter((F.col("campaign_id") == campaign_id) & (F.col("status") == CONTACTED)
                       & (F.col("contact_ts") >= since))
    if "contact_day" in history.columns:
        h = h.filter(F.col("contact_day") >= F.to_date(since))
    derived = F.col("event_id") == event_id(*map(F.col, ("campaign_id", "transaction_id", "channel_type", "status")))
    latest = h.groupBy("ban_hash", F.when(derived, work_key_of("transaction_id")).alias("work")).agg(
        F.max(F.struct("contact_ts", "event_id", "reason_code")).alias("last"))
    return latest.groupBy("ban_hash").agg(F.collect_list(F.struct("last", "work")).alias("_contacts"))


def with_last_contact(work: DataFrame, history: DataFrame, campaign_id: str, as_of: dt.datetime | Column,
                      window_days: int, key_column: str = "ban_hash", work_key: str | None = None) -> DataFrame:
    """Add ``last_contact``, the account's latest contact in the window (time, event id, reason), or null.

    With ``work_key`` a row's own earlier contacts do not count, so work that
    is done again meets the same decision.
    """
    recent = recent_contacts(history, campaign_id, as_of, window_days).withColumnRenamed("ban_hash", "_sup_key")
    out = work.join(recent, F.col(key_column) == F.col("_sup_key"), "left").drop("_sup_key")
    contacts = F.col("_contacts")
    if work_key:
        contacts = F.filter(contacts, lambda c: ~c["work"].eqNullSafe(F.col(work_key)))
    return out.withColumn("last_contact", F.array_max(F.transform(contacts, lambda c: c["last"]))).drop("_contacts")


def suppression_check(work: DataFrame, history: DataFrame, campaign_id: str, as_of: dt.datetime | Column,
                      window_days: int, key_column: str = "ban_hash", work_key: str | None = None) -> DataFrame:
    """Add ``suppressed`` and ``suppression_reason`` to work rows keyed by the account pseudonym.

    See :func:`with_last_contact` for the contacts that count.
    """
    out = with_last_contact(work, history, campaign_id, as_of, window_days, key_column, work_key)
    last = F.col("last_contact")
    reason = F.when(last.isNotNull(), F.coalesce(F.nullif(last["reason_code"], F.lit("")), F.lit(SUPPRESSION_REASON_DEFAULT)))
    return out.withColumns({"suppressed": last.isNotNull(), "suppression_reason": reason}).drop("last_contact")


def event_id(campaign_id: Column, transaction_id: Column, channel: Column, status: Column) -> Column:
    """A derived event id: the same outcome of a run always gets the same id."""
    return F.sha2(F.concat_ws("|", campaign_id, transaction_id, channel, status), 256)



def normalize_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trim and upper-case channel and status; split off unsupported channels.

    Returns ``(accepted, rejected)``; rejected rows carry ``reject_reason``.
    """
    e = events.withColumns({"channel_type": F.upper(F.trim("channel_type")), "status": F.upper(F.trim("status"))})
    ok = F.coalesce(F.col("channel_type").isin(CHANNELS), F.lit(False))
    return e.filter(ok), e.filter(~ok).withColumn("reject_reason", F.lit("UNSUPPORTED_CHANNEL"))


def history_append_frame(events: DataFrame, stored: DataFrame | None, stamp_created: bool = True) -> DataFrame:
    """The new events to append: one row per event id not already stored.

    With ``stamp_created`` the created time is set equal to the contact
    time. Replays within the input collapse to one row and ids already in
    the store are skipped. A replay carries its original campaign and contact
    time, so callers whose events fall on known days pass only those days of
    the store.
    """
    e = events.withColumn("created_ts", F.col("contact_ts")) if stamp_created else events
    e = e.select(*HISTORY_COLUMNS).dropDuplicates(["event_id"])
    if stored is not None:
        if "contact_day" in stored.columns:
            keys = stored.select("campaign_id", "contact_day", "event_id")
            e = (e.withColumn("contact_day", F.to_date("contact_ts"))
                 .join(keys, ["campaign_id", "contact_day", "event_id"], "left_anti").drop("contact_day"))
        else:
            e = e.join(stored.select("event_id"), "event_id", "left_anti")
    return e.select(*HISTORY_COLUMNS)


def repeatable(stored: DataFrame | None, events: DataFrame) -> DataFrame | None:
    """The stored events that ``events`` can repeat: those of their campaigns, between their first and last day.

    Both are found first and become constants, so only those partitions of the store are read.
    """
    if stored is None:
        return None
    days = F.to_date("contact_ts")
    first, last, campaigns = events.agg(F.min(days), F.max(days), F.collect_set("campaign_id")).first()
    return stored.filter(F.col("contact_day").between(F.lit(first), F.lit(last)) & F.col("campaign_id").isin(campaigns))


def write_history(new_events: DataFrame, path: str) -> None:
    """Append events to the history table, partitioned by campaign and contact day.

    Rows are rebalanced on the partition columns first, so each folder gets
    few files; adaptive execution splits a hot day across several tasks.
    """
    (new_events.withColumn("contact_day", F.to_date("contact_ts"))
     .hint("rebalance", "campaign_id", "contact_day")
     .write.mode("append").partitionBy("campaign_id", "contact_day").parquet(path))


def read_history(spark, path: str) -> DataFrame:
    """Read a history table written by :func:`write_history` (with its ``contact_day``)."""
    from billreach.schemas import SOURCE_FIELDS
    from billreach.sources.tables import conform

    fields = SOURCE_FIELDS["contact_history"] + [("contact_day", "date")]
    df = spark.read.schema(", ".join(f"`{n}` {t}" for n, t in fields)).parquet(path)
    return conform(df, fields)


def outcome_validate(records: DataFrame) -> DataFrame:
    """Mark outcome records accepted or rejected (status checked before channel)."""
    status = F.upper(F.col("status"))
    channel = F.upper(F.col("channel_type"))
    status_ok = F.coalesce(status.isin(HISTORY_STATUSES), F.lit(False))
    channel_ok = F.coalesce(channel.isin(CHANNELS), F.lit(False))
    reason = F.when(~status_ok, F.lit("UNSUPPORTED_STATUS")).when(~channel_ok, F.lit("UNSUPPORTED_CHANNEL"))
    return records.withColumns({"status": status, "channel_type": channel, "accepted": status_ok & channel_ok,
                                "reject_reason": reason})


def migrate_history_keys(history: DataFrame, key: str, raw_campaigns: list[str]) -> DataFrame:
    """Key every event by the hashed BAN, hashing ids that campaigns stored raw."""
    raw = F.col("campaign_id").isin(raw_campaigns) & ~is_hex_digest("ban_hash")
    return history.withColumn("ban_hash", F.when(raw, ban_hash("ban_hash", key)).otherwise(F.col("ban_hash")))
