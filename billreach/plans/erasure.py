"""Erasing customers from contact data and contact history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billreach.functions.crypto import ban_hash
from billreach.functions.normalize import unicode_strip


def requested_bans(requests: DataFrame) -> DataFrame:
    """The distinct account numbers of column ``ban``, without white space around them; null and empty ones name nobody."""
    return requests.select(unicode_strip(F.col("ban")).alias("ban")).filter("ban != ''").distinct()


def contacts_with_requests(contacts: DataFrame, bans: DataFrame) -> DataFrame:
    """Contact rows with the requested account number each belongs to (``_bans``, empty for all others)."""
    wanted = bans.withColumnRenamed("ban", "_ban")
    found = contacts.join(wanted, unicode_strip(F.col("ban")) == F.col("_ban"), "left")
    return found.withColumn("_bans", F.array_compact(F.array("_ban"))).drop("_ban")


def history_with_requests(history: DataFrame, bans: DataFrame, hash_key: str) -> DataFrame:
    """History rows with the requested account numbers they name (``_bans``).

    A row names an account by its key, which is the account number or its
    hash, and by the transaction id, which ends in the account number and the
    channel. Both can name different accounts.
    """
    keys = bans.select(F.col("ban").alias("_by_key"), F.explode(F.array("ban", ban_hash("ban", hash_key))).alias("_key"))
    ids = bans.withColumnRenamed("ban", "_by_id")
    in_id = unicode_strip(F.regexp_extract("transaction_id", r"(?s):([^:]*)-(?:email|sms)\z", 1))
    found = history.join(keys, unicode_strip(F.col("ban_hash")) == F.col("_key"), "left").join(ids, in_id == F.col("_by_id"), "left")
    return found.withColumn("_bans", F.array_distinct(F.array_compact(F.array("_by_key", "_by_id")))).drop("_by_key", "_key", "_by_id")


def erase_customers(contacts: DataFrame, history: DataFrame, requests: DataFrame, hash_key: str, root: str) -> DataFrame:
    """Write both tables without the customers of ``requests`` and report the rows erased for each of them.

    The new tables are ``<root>/customer_contact`` and ``<root>/contact_history``;
    all other rows stay as they are, repeats included. Erased rows are counted
    from the source tables, so no copy of them is written anywhere. Returns
    ``ban``, ``contact_rows`` and ``history_rows``, also where nothing was found.
    """
    bans = requested_bans(requests)
    report = bans
    for name, count, rows in (("customer_contact", "contact_rows", contacts_with_requests(contacts, bans)),
                              ("contact_history", "history_rows", history_with_requests(history, bans, hash_key))):
        rows.filter(F.size("_bans") == 0).drop("_bans").write.parquet(f"{root}/{name}")
        erased = rows.select(F.explode("_bans").alias("ban")).groupBy("ban").agg(F.count("*").alias(count))
        report = report.join(erased, "ban", "left").na.fill(0, [count])
    return report
