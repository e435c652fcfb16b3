"""Candidate files: JSON arrays of nested candidates and header CSV extracts.

Both readers take the campaign's declared candidate schema, so nothing is
inferred: text ids keep leading zeros and phone numbers stay text even
when a file writes them as JSON numbers. CSV item lists arrive as quoted
JSON text; rows whose items cannot be parsed are kept with their raw text
and ``parse_ok`` false, for the caller to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billreach.schemas import (CREDIT_ITEM_FIELDS, PENDING_CANDIDATE_FIELDS, PROMO_CANDIDATE_FIELDS,
                               PROMO_ITEM_FIELDS, struct_ddl)
from billreach.settings import PENDING_CREDITS, PROMOTION_EXPIRY

CANDIDATE_FIELDS = {PENDING_CREDITS: PENDING_CANDIDATE_FIELDS, PROMOTION_EXPIRY: PROMO_CANDIDATE_FIELDS}
ITEM_FIELDS = {PENDING_CREDITS: CREDIT_ITEM_FIELDS, PROMOTION_EXPIRY: PROMO_ITEM_FIELDS}
ITEM_COLUMN = {PENDING_CREDITS: "credit_details", PROMOTION_EXPIRY: "promo_details"}

# Text fields that files may write as JSON numbers.
PHONE_FIELDS = {"cg_phone_nbr", "phone_number"}

# Optional credit item fields the rules read when a file supplies them.
OPTIONAL_CREDIT_FIELDS = [("credit_type", "string"), ("credit_name", "string"), ("posting_date", "string")]


def _item_fields(campaign_id: str) -> list[tuple[str, str]]:
    extra = OPTIONAL_CREDIT_FIELDS if campaign_id == PENDING_CREDITS else []
    return ITEM_FIELDS[campaign_id] + extra


def _item_array(campaign_id: str, upper: bool) -> str:
    return f"array<{struct_ddl(_item_fields(campaign_id), upper=upper)}>"


def _phones_as_variants(fields: list[tuple[str, str]]) -> list[tuple[str, str]]:
    return [(name, "variant" if name in PHONE_FIELDS else dtype) for name, dtype in fields]


def file_schema(campaign_id: str) -> str:
    """DDL of a candidate file record: upper-case names, items with optional fields.

    Phone numbers are variants, which take texts and numbers alike. For a
    number in a text field Spark would go back to the file, once for each.
    """
    items = f"array<{struct_ddl(_phones_as_variants(_item_fields(campaign_id)), upper=True)}>"
    return ", ".join(f"`{name.upper()}` {items if name == ITEM_COLUMN[campaign_id] else dtype}"
                     for name, dtype in _phones_as_variants(CANDIDATE_FIELDS[campaign_id]))


def _lower_columns(df: DataFrame, campaign_id: str) -> DataFrame:
    cols = []
    for name, dtype in CANDIDATE_FIELDS[campaign_id]:
        c = F.col(f"`{name.upper()}`")
        if name == ITEM_COLUMN[campaign_id]:
            c = c.cast(_item_array(campaign_id, upper=False))
        cols.append((c.cast(dtype) if name in PHONE_FIELDS else c).alias(name))
    return df.select(*cols)


def read_candidates_json(spark: SparkSession, path: str, campaign_id: str) -> DataFrame:
    """Read JSON array files of candidates under the declared schema.

    Unknown keys are ignored and absent keys become null; a missing path is
    an error, not an empty result.
    One task reads a whole array, so large extracts should come as a folder
    of several files.
    """
    df = spark.read.schema(file_schema(campaign_id)).option("multiLine", True).json(path)
    return _lower_columns(df, campaign_id)


def parse_items(text: Column, item_ddl: str) -> Column:
    """Struct ``(items, ok, raw)`` of a JSON text item list.

    Null or empty text is an empty list. Text that is a JSON array is read
    as items; otherwise the text with doubled quotes collapsed is tried; if
    that fails too the items are empty, ``ok`` is false and ``raw`` keeps
    the original text.
    """
    def is_array(t: Column) -> Column:
        v = F.try_parse_json(t)
        return F.coalesce(v.isNotNull() & F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))

    collapsed = F.replace(text, F.lit('""'), F.lit('"'))
    empty = text.isNull() | (F.trim(text) == "")
    first = is_array(text)
    second = is_array(collapsed)
    items = (F.when(empty, F.array().cast(item_ddl))
             .when(first, F.from_json(text, item_ddl))
             .when(second, F.from_json(collapsed, item_ddl))
             .otherwise(F.array().cast(item_ddl)))
    ok = empty | first | second
    return F.struct(items.alias("items"), ok.alias("ok"), F.when(~ok, text).alias("raw"))


def _csv_value(c: Column, dtype: str) -> Column:
    if dtype == "boolean":
        low = F.lower(F.trim(c))
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if dtype == "string":
        return c
    return c.try_cast(dtype)


def read_candidates_csv(spark: SparkSession, path: str, campaign_id: str) -> DataFrame:
    """Read a header CSV of candidates: text values, case-folded headers, parsed items.

    Adds ``parse_ok``, ``raw_details`` (the text of unparsable item lists)
    and ``item_count``. Empty fields are null.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .option("inferSchema", False).option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(path))
    raw = raw.toDF(*[c.strip().lower() for c in raw.columns])
    item_col = ITEM_COLUMN[campaign_id]
    parsed = parse_items(F.col(item_col), _item_array(campaign_id, upper=True))
    cols = []
    for name, dtype in CANDIDATE_FIELDS[campaign_id]:
        if name == item_col:
            continue
        c = F.col(name) if name in raw.columns else F.lit(None).cast("string")
        cols.append(_csv_value(c, dtype).alias(name))
    df = raw.select(*cols, parsed.alias("_p"))
    return df.select(
        *[c for c, _ in CANDIDATE_FIELDS[campaign_id] if c != item_col],
        F.col("_p.items").cast(_item_array(campaign_id, upper=False)).alias(item_col),
        F.col("_p.ok").alias("parse_ok"), F.col("_p.raw").alias("raw_details"),
        F.size("_p.items").cast("int").alias("item_count"))


def parse_detail_text(df: DataFrame, text_column: str, campaign_id: str) -> DataFrame:
    """Add typed items, ``ok`` and ``raw`` parsed from a JSON text item column."""
    parsed = parse_items(F.col(text_column), _item_array(campaign_id, upper=True))
    return df.withColumn("_p", parsed).withColumns({
        "items": F.col("_p.items").cast(_item_array(campaign_id, upper=False)),
        "ok": F.col("_p.ok"), "raw": F.col("_p.raw")}).drop("_p")


def quarantine(rows: DataFrame, ok_column: str, path: str) -> DataFrame:
    """Write rows that failed to parse to ``path``; return the rows that parsed."""
    rows.filter(~F.col(ok_column)).write.mode("overwrite").parquet(path)
    return rows.filter(F.col(ok_column))
