"""Work messages: envelopes around candidates, sealing, and the message table.

A work message carries one candidate (``source_context``) with the run,
campaign and domain, an idempotency key and a correlation id. Bodies are
sealed before they are stored and opened by the consumer; both are native
expressions, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billreach.functions.crypto import open_frame, seal_frame
from billreach.functions.frames import with_fields_of
from billreach.operators.payloads import idempotency_key
from billreach.schemas import ENVELOPE_FIELDS, ddl

ENVELOPE_DDL = ddl([(n, t) for n, t in ENVELOPE_FIELDS])
REQUIRED_ENVELOPE_FIELDS = ["run_id", "campaign_id", "domain"]
CONTENT_TYPE = "application/json"


def upper_struct_type(df: DataFrame) -> str:
    """DDL of a struct of ``df``'s columns with upper-case names, nested item fields included."""
    def conv(dt) -> str:
        s = dt.simpleString()
        if dt.typeName() == "array" and dt.elementType.typeName() == "struct":
            inner = ",".join(f"{f.name.upper()}:{f.dataType.simpleString()}" for f in dt.elementType.fields)
            return f"array<struct<{inner}>>"
        return s
    return "struct<" + ",".join(f"{f.name.upper()}:{conv(f.dataType)}" for f in df.schema.fields) + ">"


def source_context(df: DataFrame) -> Column:
    """The whole candidate row as a struct with upper-case field names."""
    return F.struct(*[F.col(c) for c in df.columns]).cast(upper_struct_type(df))


def work_message_build(candidates: DataFrame, run_id: str, campaign_id: str, domain: str,
                       manual_run: bool = False) -> DataFrame:
    """One envelope per candidate: keys, defaults and the candidate as context.

    Returns the envelope fields, ``source_context`` as JSON text and
    ``envelope_json`` with every field written out (nulls included).
    """
    ctx = source_context(candidates)
    ban = F.coalesce(F.col("ban"), F.lit(""))
    account = F.coalesce(F.col("acct_id").cast("string"), F.lit(""))
    env = candidates.select(
        F.lit(run_id).alias("run_id"), F.lit(campaign_id).alias("campaign_id"), F.lit(domain).alias("domain"),
        ban.alias("ban"), account.alias("account_id"), F.uuid().alias("correlation_id"),
        F.lit(0).alias("attempt_count"), idempotency_key(run_id, campaign_id, ban, account).alias("idempotency_key"),
        ctx.alias("_ctx"), F.lit(manual_run).alias("manual_run"))
    body = F.struct("run_id", "campaign_id", "domain", "ban", "account_id", "correlation_id", "attempt_count",
                    "idempotency_key", F.col("_ctx").alias("source_context"), "manual_run")
    return env.withColumns({
        "source_context": F.to_json("_ctx", {"ignoreNullFields": "false"}),
        "envelope_json": F.to_json(body, {"ignoreNullFields": "false"}),
    }).drop("_ctx")


def work_message_parse(raw: DataFrame, column: str = "raw") -> DataFrame:
    """Parse envelope JSON: unknown keys ignored, defaults filled, bad envelopes flagged.

    Absent optional fields take their defaults: empty BAN and account id,
    attempt count 0, not a manual run, a fresh correlation id, and the key
    ``<run>:<campaign>:<ban or account id>``. ``ok`` is false and ``error``
    names the problem (text that is not a JSON object, or the first missing
    of run, campaign and domain).
    """
    text = F.col(column)
    is_object = F.coalesce(F.trim(text).startswith("{") & F.try_parse_json(text).isNotNull(), F.lit(False))
    parsed = F.from_json(text, ENVELOPE_DDL)
    envelope_names = [n for n, _ in ENVELOPE_FIELDS]
    keep = [c for c in raw.columns if c not in set(envelope_names) | {"ok", "error"}]
    env_struct = F.struct(is_object.alias("_is_object"),
                          *[parsed[n].alias(f"_e_{n}") for n in envelope_names])
    df = with_fields_of(raw.select(*keep), env_struct)
    missing = None
    for f in reversed(REQUIRED_ENVELOPE_FIELDS):
        cond = F.coalesce(F.col(f"_e_{f}"), F.lit("")) == ""
        missing = F.when(cond, F.lit(f"Missing required field: {f}")) if missing is None else \
            F.when(cond, F.lit(f"Missing required field: {f}")).otherwise(missing)
    error = F.when(~F.col("_is_object"), F.lit("Invalid JSON")).otherwise(missing)
    obj = F.col("_is_object")

    def field(n: str) -> Column:
        return F.when(obj, F.col(f"_e_{n}"))

    who = F.coalesce(F.nullif(field("ban"), F.lit("")), F.coalesce(field("account_id"), F.lit("")))
    derived_key = F.when(field("run_id").isNotNull() & field("campaign_id").isNotNull(),
                         F.concat_ws(":", field("run_id"), field("campaign_id"), who))

    return df.select(
        *keep,
        field("run_id").alias("run_id"), field("campaign_id").alias("campaign_id"), field("domain").alias("domain"),
        F.coalesce(field("ban"), F.lit("")).alias("ban"),
        F.coalesce(field("account_id"), F.lit("")).alias("account_id"),
        F.when(obj, F.coalesce(F.nullif(F.col("_e_correlation_id"), F.lit("")), F.uuid())).alias("correlation_id"),
        F.coalesce(field("attempt_count"), F.lit(0)).alias("attempt_count"),
        F.coalesce(F.nullif(field("idempotency_key"), F.lit("")), derived_key).alias("idempotency_key"),
        field("source_context").alias("source_context"),
        F.coalesce(field("manual_run"), F.lit(False)).alias("manual_run"),
        error.alias("error"),
    ).withColumn("ok", F.col("error").isNull())


def message_seal(envelopes: DataFrame, key_b64: str, body: str = "envelope_json") -> DataFrame:
    """Add ``token``, the sealed body (random IV, so write it once before reuse)."""
    return seal_frame(envelopes, body, key_b64, "token")


def message_open(sealed: DataFrame, key_b64: str, token: str = "token") -> DataFrame:
    """Add ``ok`` and ``body``: the opened text, or ok false and a null body."""
    return open_frame(sealed, token, key_b64, "ok", "body")


def message_rows(envelopes: DataFrame, key_b64: str, publish_id: str) -> DataFrame:
    """Rows of the message table: message id (the idempotency key), headers and sealed body."""
    sealed = message_seal(envelopes, key_b64)
    return sealed.select(
        F.col("idempotency_key").alias("message_id"), "correlation_id", F.lit(CONTENT_TYPE).alias("content_type"),
        F.col("token").alias("body"), F.lit(publish_id).alias("publish_id"),
        F.current_timestamp().alias("enqueued_ts"), "campaign_id")


def publish(messages: DataFrame, table: str) -> None:
    """Append message rows to the message table, partitioned by campaign."""
    messages.write.mode("append").partitionBy("campaign_id").parquet(table)
