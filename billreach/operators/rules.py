"""Per-account campaign rules as column expressions over candidate rows.

A candidate is one audience row. These steps derive what a payload shows:
the account profile, the resolved contact, the first three items, month
labels and the bill impact. They are array lambdas and scalar expressions,
so they run inside generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billreach.functions.crypto import ban_hash
from billreach.functions.dates import bill_month, month_label, next_bill_month, posting_month
from billreach.functions.normalize import empty_to_null
from billreach.functions.text import last4

ITEMS_PER_PAYLOAD = 3
DEFAULT_CREDIT_TYPE = "Trade In"
PROMO_TYPE = "Trade-In"
SUPPRESSION_REASON_DEFAULT = "RECENT_CAMPAIGN_CONTACT"


def first_items(items: Column, n: int = ITEMS_PER_PAYLOAD) -> Column:
    """The first ``n`` items by position, each as ``(sequence, item)`` with sequence from 1."""
    return F.transform(F.slice(F.coalesce(items, F.array()), 1, n),
                       lambda x, i: F.struct((i + 1).cast("int").alias("sequence"), x.alias("item")))


def _field(item: Column, struct_type: T.StructType | None, name: str, dtype: str = "string") -> Column:
    """An optional item field: its value when the item type has it, else null."""
    if struct_type is not None and name in struct_type.fieldNames():
        return item[name]
    return F.lit(None).cast(dtype)


def _item_type(df: DataFrame, column: str) -> T.StructType | None:
    dtype = df.schema[column].dataType
    return dtype.elementType if isinstance(dtype, T.ArrayType) else None


def credit_list(df: DataFrame, as_of_date: Column, column: str = "credit_details",
                close_day: str = "bill_close_day") -> Column:
    """The ``credits`` attribute: first three credits with type, name, amount, last four and month."""
    item_type = _item_type(df, column)
    month = posting_month(F.col(close_day), as_of_date)

    def one(s):
        item = s["item"]
        ctype = F.coalesce(empty_to_null(_field(item, item_type, "credit_type")), F.lit(DEFAULT_CREDIT_TYPE))
        return F.struct(
            s["sequence"].alias("sequence"),
            ctype.alias("creditType"),
            F.coalesce(empty_to_null(_field(item, item_type, "credit_name")), ctype).alias("creditName"),
            F.coalesce(item["credit_amount"].cast("double"), F.lit(0.0)).alias("creditAmount"),
            last4(item["phone_number"]).alias("lineLast4"),
            F.coalesce(empty_to_null(_field(item, item_type, "posting_date")), month).alias("postingDate"),
        )

    return F.transform(first_items(F.col(column)), one)


def promo_list(column: str = "promo_details") -> Column:
    """The ``promoList`` attribute: first three promotions with fixed type and name."""
    def one(s):
        item = s["item"]
        return F.struct(
            s["sequence"].alias("sequence"),
            F.lit(PROMO_TYPE).alias("promoType"),
            F.lit(PROMO_TYPE).alias("promoName"),
            F.coalesce(item["credit_amount"].cast("double"), F.lit(0.0)).alias("promoAmount"),
            last4(item["phone_number"]).alias("lineLast4"),
        )

    return F.transform(first_items(F.col(column)), one)


def contact_resolve(df: DataFrame) -> DataFrame:
    """Add the resolved contact of each candidate.

    A non-empty profile login means registered and replaces the email; empty
    email and phone count as absent; blanks are kept (no trimming, no check).
    """
    registered = F.coalesce(F.col("cg_profile_slid") != F.lit(""), F.lit(False))
    email = empty_to_null(F.when(registered, F.col("cg_profile_slid")).otherwise(F.col("cg_email")))
    return df.withColumns({
        "first_name": F.coalesce(F.col("cg_first_nm"), F.lit("")),
        "online_registered": registered,
        "email": email,
        "phone": empty_to_null(F.col("cg_phone_nbr").cast("string")),
    })


def account_profile(df: DataFrame, hash_key: str | None) -> DataFrame:
    """Project BAN, FAN and platform with ``''`` for absent values.

    With a key the BAN becomes its history pseudonym; without one it stays raw.
    """
    ban = ban_hash("ban", hash_key) if hash_key is not None else F.coalesce(F.col("ban"), F.lit(""))
    platform = F.col("platform_handler") if "platform_handler" in df.columns else F.lit(None).cast("string")
    return df.select(ban.alias("ban"), F.coalesce(F.col("curr_fan_id"), F.lit("")).alias("fan"),
                     F.coalesce(platform, F.lit("")).alias("platform"))


def bill_months(df: DataFrame) -> DataFrame:
    """Add current and next bill month labels of promotion-expiry candidates."""
    d = F.col("current_bill_cycle_date")
    return df.withColumns({"curr_bill_date": bill_month(d), "next_bill_date": next_bill_month(d),
                           "month_label": month_label(d)})


def expiring_amount(column: str = "promo_details") -> Column:
    """Exact decimal sum of every item's credit amount, nulls as 0."""
    zero = F.lit(0).cast("decimal(38,2)")
    return F.aggregate(F.coalesce(F.col(column), F.array()), zero,
                       lambda acc, x: (acc + F.coalesce(x["credit_amount"], F.lit(0))).cast("decimal(38,2)"))


def promo_count_columns(df: DataFrame) -> list[Column]:
    """Promotion count sources in order of preference: a supplied current count, then the completed count."""
    return [F.col(c) for c in ("current_promo_count", "completed_promo_count") if c in df.columns]


def bill_impact(df: DataFrame) -> DataFrame:
    """Add the expiring total over all items, the estimated next bill and the promotion count.

    The count is the candidate's current count when a file supplies one,
    else the completed count, else 0.
    """
    total = expiring_amount()
    balance = F.coalesce(F.col("current_total_balance_due"), F.lit(0)).cast("decimal(38,2)")
    return df.withColumns({
        "total_expiring_amount": total,
        "estimated_next_bill": (balance - total).cast("decimal(38,2)"),
        "total_expiring_promos": F.coalesce(*promo_count_columns(df), F.lit(0)).cast("bigint"),
    })
