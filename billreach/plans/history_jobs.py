"""Batch jobs over contact history and campaign runs, each ``(spark, tables_dir)``.

History is the append-only outreach log that suppression reads. These jobs
report on it (latest contacts, frequencies, reconciliation, hand-off
counts), validate and route its rows, rewrite its keys, and run the two
campaigns against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billreach.functions.crypto import ban_hash
from billreach.functions.frames import existing, materialize
from billreach.operators import history as hist
from billreach.operators.delivery import AcceptingTransport, Transport, final_status
from billreach.operators.kept_tables import latest_versions, read_kept, upsert
from billreach.operators.routing import active_campaign_gate as gate
from billreach.operators.routing import campaign_configs, campaign_route as route
from billreach.plans import audience
from billreach.plans.campaigns import RunOutputs, run_campaign
from billreach.plans.extract_jobs import _src
from billreach.session import scratch_path
from billreach.settings import DEFAULT_SETTINGS, PENDING_CREDITS, PROMOTION_EXPIRY, RunSettings


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _src(spark, tables_dir).contact_history


def distinct_events(history: DataFrame) -> DataFrame:
    """One row per event id (replays are identical copies)."""
    return history.dropDuplicates(["event_id"])


def latest_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent CONTACTED event per campaign and account key."""
    return hist.latest_contact(_history(spark, tables_dir))


def suppression_check(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS,
                      campaign_id: str = PENDING_CREDITS) -> DataFrame:
    """Whether each account had a CONTACTED event for the campaign within the window."""
    src = _src(spark, tables_dir)
    accounts = src.billing_account.select("acct_id", ban_hash("acct_nbr", settings.hash_key).alias("ban_hash"))
    out = hist.suppression_check(accounts, src.contact_history, campaign_id, settings.as_of,
                                 settings.suppression_window_days)
    return out.select("acct_id", "ban_hash", "suppressed", F.col("suppression_reason").alias("reason"))


def contact_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accounts and events contacted per campaign, channel and UTC contact day."""
    h = _history(spark, tables_dir).filter(F.col("status") == hist.CONTACTED)
    return h.groupBy("campaign_id", "channel_type", F.to_date("contact_ts").alias("contact_day")).agg(
        F.countDistinct("ban_hash").alias("accounts"), F.countDistinct("event_id").alias("events"))


def handoff_summary(spark: SparkSession, tables_dir: str, target: str = "GATEWAY") -> DataFrame:
    """Hand-off records per target, campaign, channel and status."""
    h = _history(spark, tables_dir)
    return h.groupBy("campaign_id", "channel_type", "status").agg(
        F.countDistinct("event_id").alias("record_count")).select(
        F.lit(target).alias("handoff_target"), "campaign_id", "channel_type", "status", "record_count")


def run_reconciliation_frame(history: DataFrame) -> DataFrame:
    """Per run and campaign: account counts by final outcome and the run status.

    The run is the transaction id's text before the first ``:``; each
    account's outcome is its latest event's status.
    """
    h = history.filter(F.col("transaction_id").isNotNull()).withColumn(
        "run_id", F.substring_index("transaction_id", ":", 1))
    last = h.groupBy("run_id", "campaign_id", "ban_hash").agg(
        F.max(F.struct("contact_ts", "event_id", "status")).alias("b"))
    s = F.col("b.status")
    per = last.groupBy("run_id", "campaign_id").agg(
        F.count(F.lit(1)).alias("input_count"),
        F.count_if(s == hist.CONTACTED).alias("eligible_count"),
        F.count_if(s == hist.EXCLUDED).alias("excluded_count"),
        F.count_if(s == hist.SUPPRESSED).alias("suppressed_count"),
        F.count_if(s == hist.FAILED).alias("error_count"))
    return per.withColumn("status", F.when(F.col("error_count") == 0, F.lit("COMPLETED")).otherwise(F.lit("FAILED")))


def run_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciliation counts and final status of every run found in history."""
    return run_reconciliation_frame(_history(spark, tables_dir)).select(
        "run_id", "campaign_id", "input_count", "eligible_count", "excluded_count", "suppressed_count",
        "error_count", "status")


def outcome_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows checked as outcome records: accepted, or rejected with a reason."""
    out = hist.outcome_validate(_history(spark, tables_dir))
    return out.select("event_id", "status", "channel_type", "accepted", "reject_reason")


def campaign_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route each history row's campaign to its registered rules, or mark it unrouted."""
    work = _history(spark, tables_dir).select("event_id", "campaign_id")
    return route(work)


def active_campaign_gate(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """History rows as work items, kept only for campaigns active in the domain."""
    work = _history(spark, tables_dir).select("event_id", "campaign_id", F.lit(settings.domain).alias("domain"))
    out = gate(work, campaign_configs(spark))
    return out.select("event_id", "campaign_id", "suppression_window_days")


def retry_dispositions(history: DataFrame, max_deliveries: int = 5,
                       non_retryable_reasons: tuple[str, ...] = ("OPT_OUT",)) -> DataFrame:
    """Per transaction id: attempts and DONE, DEAD_LETTER or RETRY."""
    h = distinct_events(history).filter(F.col("transaction_id").isNotNull()
                                        & F.col("status").isin(hist.FAILED, hist.CONTACTED))
    per = h.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(F.col("status") == hist.CONTACTED).alias("_done"),
        F.bool_or((F.col("status") == hist.FAILED)
                  & F.coalesce(F.col("reason_code").isin(list(non_retryable_reasons)), F.lit(False))).alias("_hard"))
    disposition = (F.when(F.col("_done"), F.lit("DONE"))
                   .when(F.col("_hard") | (F.col("attempts") >= max_deliveries), F.lit("DEAD_LETTER"))
                   .otherwise(F.lit("RETRY")))
    return per.select("transaction_id", "attempts", disposition.alias("disposition"))


def retry_dead_letter(spark: SparkSession, tables_dir: str, max_deliveries: int = 5) -> DataFrame:
    """Retry and dead-letter dispositions of failed hand-offs; writes both tables."""
    out = retry_dispositions(_history(spark, tables_dir), max_deliveries)
    root = scratch_path(spark, "retry")
    out.write.mode("overwrite").partitionBy("disposition").parquet(root)
    stored = spark.read.parquet(root)
    return stored.select("transaction_id", "attempts", "disposition")


def history_key_migrate(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """A new history snapshot keyed everywhere by the hashed BAN."""
    h = distinct_events(_history(spark, tables_dir))
    migrated = hist.migrate_history_keys(h, settings.hash_key, [PROMOTION_EXPIRY])
    path = scratch_path(spark, "history-migrated")
    hist.write_history(migrated, path)
    return hist.read_history(spark, path).select("event_id", "campaign_id", "ban_hash")


def append_events(spark: SparkSession, events: DataFrame, store: str) -> DataFrame:
    """Append events to a history store, skipping ids it holds; returns the rejected rows."""
    accepted, rejected = hist.normalize_events(events)
    stored = existing(lambda: hist.read_history(spark, store))
    hist.write_history(hist.history_append_frame(accepted, hist.repeatable(stored, accepted)), store)
    return rejected


def history_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the history rows to a new store twice; the store holds each event once.

    Rows with an unsupported channel go to the store's rejected folder.
    """
    events = _history(spark, tables_dir)
    store = scratch_path(spark, "history-store")
    append_events(spark, events, store).write.mode("overwrite").parquet(f"{store}-rejected")
    append_events(spark, events, store)
    return hist.read_history(spark, store).select(*hist.HISTORY_COLUMNS)


def pending_credits_campaign(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS,
                             transport: Transport | None = None) -> DataFrame:
    """One pending-credits run: suppression, payloads, hand-off and history."""
    src = _src(spark, tables_dir)
    candidates = audience.pending_credits_audience(src, settings, ordered=False)
    outputs = RunOutputs(scratch_path(spark, "pending-credits-run"))
    return run_campaign(spark, candidates, PENDING_CREDITS, settings, src.contact_history, outputs,
                        transport or AcceptingTransport())


def history_events(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """History events one pending-credits run derives, every hand-off accepted."""
    out = pending_credits_campaign(spark, tables_dir, settings, AcceptingTransport())
    return out.select("ban_hash", "campaign_id", "channel_type", "status", "reason_code", "transaction_id")


def audience_records(outcome_rows: DataFrame, candidates: DataFrame, campaign_id: str,
                     settings: RunSettings) -> DataFrame:
    """One audience record per BAN from a run's channel outcomes.

    The channel count is the largest that one row of the audience has, where
    the candidates say so (``row_channels``), else the number of channels served.
    """
    per = outcome_rows.groupBy("ban").agg(
        F.count(F.lit(1)).alias("_channels"),
        F.bool_or(F.col("status") == hist.CONTACTED).alias("_ok"),
        F.bool_or(F.col("status") == hist.SUPPRESSED).alias("_held"))
    of_row = F.max("row_channels") if "row_channels" in candidates.columns else F.lit(None)
    cand = candidates.groupBy("ban").agg(F.max("acct_id").alias("acct_id"), F.max("curr_fan_id").alias("fan"), of_row.alias("_of_row"))
    a = cand.join(per, "ban", "left")
    n = F.coalesce(F.col("_channels"), F.lit(0))
    ok = F.coalesce(F.col("_ok"), F.lit(False))
    held = F.coalesce(F.col("_held"), F.lit(False))
    return a.select(F.lit(settings.run_id).alias("run_id"), F.lit(campaign_id).alias("campaign_id"),
                    F.col("acct_id").cast("string").alias("customer_id"), "ban", "fan",
                    F.when(held, F.lit(0)).otherwise(F.coalesce("_of_row", n)).cast("int").alias("channel_count"),
                    *final_status(held, n, ok),
                    F.lit(settings.as_of_iso).cast("timestamp").alias("updated_ts"))


#: What names an audience record.
RECORD_KEYS = ("run_id", "campaign_id", "ban")


def upsert_records(incoming: DataFrame, table: str) -> DataFrame:
    """Put audience records into the table of all runs, and return the table.

    The record with the greatest ``updated_ts`` stays, the incoming one on
    equal times. Records of other runs and campaigns are neither read nor written.
    """
    upsert(incoming, table, RECORD_KEYS, "updated_ts", folders=RECORD_KEYS[:2])
    return read_kept(incoming, table)


def promotion_expiry_campaign(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS,
                              transport: Transport | None = None) -> DataFrame:
    """One promotion-expiry run: payloads, hand-off, history and the run's own audience records."""
    src = _src(spark, tables_dir)
    candidates = audience.promotion_expiry_candidates(src, settings, with_channels=True)
    outputs = RunOutputs(scratch_path(spark, "promotion-expiry-run"))
    run_campaign(spark, candidates, PROMOTION_EXPIRY, settings, src.contact_history, outputs,
                 transport or AcceptingTransport())
    records = audience_records(spark.read.parquet(outputs.outcomes), spark.read.parquet(outputs.work),
                               PROMOTION_EXPIRY, settings)
    table = materialize(latest_versions(None, records, RECORD_KEYS, "updated_ts"), f"{outputs.root}/audience")
    return table.select("run_id", "campaign_id", "customer_id", "ban", "fan", "channel_count",
                        "eligibility_status", "handoff_status")
