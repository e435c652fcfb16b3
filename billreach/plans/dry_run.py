"""Dry run: render candidate files into JSON-lines payloads, nothing sent or recorded.

Reads a header CSV of candidates, quarantines rows whose item lists cannot
be parsed (with their raw text), optionally previews the first N rows in
BAN order, and writes one bare payload JSON object per line to the run's
folder. Suppression, hand-off and history are untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billreach.functions.frames import with_value
from billreach.plans.campaigns import prepare_work, render
from billreach.settings import RunSettings
from billreach.sources.candidates import read_candidates_csv


@dataclass(frozen=True)
class DryRunOutputs:
    root: str

    @property
    def payloads(self) -> str:
        return f"{self.root}/payloads"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def rendered(self) -> str:
        return f"{self.root}/rendered"


def write_payload_lines(rendered: DataFrame, path: str) -> None:
    """One bare payload JSON object per line, nothing wrapped around it."""
    rendered.filter(F.col("payload").isNotNull()).select("payload").write.mode("overwrite").text(path)


def read_payload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Transaction id and channel of every payload line in a JSON-lines folder."""
    v = F.col("v")
    r = "$.event.recipientData[0]"
    return with_value(spark.read.text(path), "v", F.parse_json(F.col("value"))).select(
        F.variant_get(v, f"{r}.header.transactionId", "string").alias("transaction_id"),
        F.upper(F.variant_get(v, f"{r}.notificationOption[0].moc", "string")).alias("channel"))


def campaign_dry_run(spark: SparkSession, csv_path: str, campaign_id: str, outputs: DryRunOutputs,
                     settings: RunSettings, limit: int = 0) -> DataFrame:
    """Render a candidate CSV; returns one row per payload written (read back)."""
    cands = read_candidates_csv(spark, csv_path, campaign_id)
    cands.filter(~F.col("parse_ok")).select("ban", "acct_id", "raw_details") \
        .write.mode("overwrite").parquet(outputs.quarantine)
    good = cands.filter(F.col("parse_ok"))
    if limit:
        good = good.orderBy("ban").limit(limit)
    work = prepare_work(good.withColumn("run_id", F.lit(settings.run_id)), campaign_id, settings)
    rendered = render(work, campaign_id, settings, history=None, skip_suppression=True)
    rendered.select("ban", "channel_type", "transaction_id", "payload") \
        .write.mode("overwrite").parquet(outputs.rendered)
    rendered = spark.read.parquet(outputs.rendered)
    write_payload_lines(rendered, outputs.payloads)
    return rendered.select("ban", "channel_type", "transaction_id")
