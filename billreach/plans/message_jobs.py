"""Batch jobs of the gather side: envelopes, sealing and publishing, ``(spark, tables_dir)``."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from billreach.functions.frames import materialize
from billreach.operators import messages as msg
from billreach.operators.routing import campaign_configs
from billreach.plans import audience
from billreach.plans.extract_jobs import _src
from billreach.session import scratch_path
from billreach.settings import DEFAULT_SETTINGS, PENDING_CREDITS, PROMOTION_EXPIRY, RunSettings
from billreach.sources.tables import Sources

ENVELOPE_COLUMNS = ["run_id", "campaign_id", "domain", "ban", "account_id", "correlation_id", "attempt_count",
                    "idempotency_key", "manual_run", "source_context"]


def campaign_audience(src: Sources, campaign_id: str, settings: RunSettings) -> DataFrame:
    """The audience job of a campaign (unordered)."""
    if campaign_id == PENDING_CREDITS:
        return audience.pending_credits_audience(src, settings, ordered=False)
    if campaign_id == PROMOTION_EXPIRY:
        return audience.promotion_expiry_audience(src, settings, ordered=False)
    raise KeyError(campaign_id)


def build_envelopes(spark: SparkSession, tables_dir: str, campaign_id: str, settings: RunSettings) -> DataFrame:
    src = _src(spark, tables_dir)
    return msg.work_message_build(campaign_audience(src, campaign_id, settings), settings.run_id, campaign_id,
                                  settings.domain)


def work_message_build(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Work envelopes around each promotion-expiry candidate."""
    env = build_envelopes(spark, tables_dir, PROMOTION_EXPIRY, settings)
    return env.select("idempotency_key", "ban", "account_id", "attempt_count", "manual_run", "correlation_id",
                      "envelope_json")


def message_seal(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Sealed tokens of the promotion-expiry work envelopes (written once, read back)."""
    env = build_envelopes(spark, tables_dir, PROMOTION_EXPIRY, settings)
    path = scratch_path(spark, "sealed")
    msg.message_seal(env, settings.seal_key).select("idempotency_key", "token", "envelope_json") \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("idempotency_key", "token")


def publish_envelopes(envelopes: DataFrame, table: str, settings: RunSettings) -> int:
    """Seal and append envelopes to the message table; returns how many were published."""
    published = Observation()
    rows = msg.message_rows(envelopes, settings.seal_key, uuid.uuid4().hex).observe(published, F.count(F.lit(1)).alias("n"))
    msg.publish(rows, table)
    return published.get["n"]


def work_message_publish(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Publish the pending-credits work messages; one count row for the campaign."""
    env = build_envelopes(spark, tables_dir, PENDING_CREDITS, settings)
    count = publish_envelopes(env, scratch_path(spark, "messages"), settings)
    return spark.createDataFrame([(PENDING_CREDITS, count)], "campaign_id string, published bigint")


RUN_SCHEMA = ("campaign_id string, run_id string, start_ts timestamp, end_ts timestamp, status string, "
              "input_count bigint, eligible_count bigint, excluded_count bigint, suppressed_count bigint, "
              "error_count bigint")


def gather(spark: SparkSession, tables_dir: str, campaign_ids: list[str], message_table: str, runs_table: str,
           settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Gather each active campaign: build, seal and publish its work, and record the run.

    Inactive or unknown campaigns publish nothing; a day without candidates is
    recorded with an input count of 0. Returns the envelopes
    published (read back from the written envelope snapshot).
    """
    active = {r.campaign_id for r in campaign_configs(spark).filter(
        (F.col("domain") == settings.domain) & F.col("active_flag")).select("campaign_id").collect()}
    out = None
    for campaign_id in campaign_ids:
        if campaign_id not in active:
            continue
        start, count, status = dt.datetime.now(dt.timezone.utc), 0, "FAILED"
        snapshot = scratch_path(spark, f"envelopes-{campaign_id.lower()}")
        try:
            env = materialize(build_envelopes(spark, tables_dir, campaign_id, settings).select(*ENVELOPE_COLUMNS, "envelope_json"),
                              snapshot)
            count, status = publish_envelopes(env, message_table, settings), "COMPLETED"
        finally:
            run = (campaign_id, settings.run_id, start, dt.datetime.now(dt.timezone.utc), status, count, 0, 0, 0,
                   int(status == "FAILED"))
            spark.createDataFrame([run], RUN_SCHEMA).write.mode("append").parquet(runs_table)
        part = env.select(*ENVELOPE_COLUMNS)
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in [
            ("run_id", "string"), ("campaign_id", "string"), ("domain", "string"), ("ban", "string"),
            ("account_id", "string"), ("correlation_id", "string"), ("attempt_count", "int"),
            ("idempotency_key", "string"), ("manual_run", "boolean"), ("source_context", "string")]))
    return out


def campaign_gather(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Gather both campaigns of the run into a new message table; the published envelopes."""
    root = scratch_path(spark, "gather")
    return gather(spark, tables_dir, [PENDING_CREDITS, PROMOTION_EXPIRY], f"{root}/messages", f"{root}/runs",
                  settings)
