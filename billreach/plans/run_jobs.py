"""Whole-run jobs: the warehouse extract, hand-off, the daily run and day replays.

Each is a function of ``(spark, tables_dir)`` that writes its outputs to
fresh folders under the session's checkpoint root and returns what it
wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billreach.functions.frames import existing, materialize
from billreach.operators import history as hist
from billreach.operators.delivery import AcceptingTransport, Transport, delivery_handoff as send, handoff_classify
from billreach.plans import audience
from billreach.plans.campaigns import RunOutputs, prepare_work, render, run_campaign
from billreach.plans.extract_jobs import _src
from billreach.plans.message_jobs import gather
from billreach.session import scratch_path
from billreach.settings import DEFAULT_SETTINGS, PENDING_CREDITS, PROMOTION_EXPIRY, RunSettings
from billreach.sources.warehouse import PENDING_CREDITS_EXTRACT, run_extract
from billreach.streaming import work_stream as ws


def warehouse_scan(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The pending-credits extract as parameterised SQL over the source tables."""
    return run_extract(_src(spark, tables_dir), PENDING_CREDITS_EXTRACT,
                       {"extract_day": settings.extract_day, "region": settings.region})


def delivery_handoff(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS,
                     transport: Transport | None = None) -> DataFrame:
    """Hand off every rendered payload of both campaigns and record each result."""
    src = _src(spark, tables_dir)
    parts = []
    for campaign_id, cands in ((PENDING_CREDITS, audience.pending_credits_audience(src, settings, ordered=False)),
                               (PROMOTION_EXPIRY, audience.promotion_expiry_candidates(src, settings))):
        work = prepare_work(cands, campaign_id, settings)
        parts.append(render(work, campaign_id, settings, history=None, skip_suppression=True)
                     .select("campaign_id", "channel_type", "transaction_id", "payload"))
    root = scratch_path(spark, "handoff")
    rendered = materialize(parts[0].unionByName(parts[1]), f"{root}/rendered")
    results = handoff_classify(materialize(send(rendered, transport or AcceptingTransport()), f"{root}/results"))
    return rendered.select("campaign_id", "channel_type", "transaction_id").join(results, "transaction_id") \
        .select("transaction_id", "campaign_id", "channel_type", "status_code", "outcome", "retry")


def suppression_replay(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2026, 9, 9),
                       last_day: dt.date = dt.date(2026, 9, 15),
                       settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Replay daily pending-credit runs in day order over one shared history store.

    Each day's run reads the source history before that day's run plus every event earlier days
    appended, so a contact on one day suppresses the account on later days
    inside the window. Days run one after another because each depends on
    the history the previous one wrote.
    """
    src = _src(spark, tables_dir)
    root = scratch_path(spark, "replay")
    store = f"{root}/history"
    outcomes = []
    day = first_day
    while day <= last_day:
        run_day = day + dt.timedelta(days=1)
        s = settings.replace(extract_day=day, run_id=f"run-{run_day:%Y%m%d}-0001",
                             as_of=dt.datetime.combine(run_day, dt.time(8), tzinfo=dt.timezone.utc))
        history = src.contact_history.filter(F.col("contact_ts") < F.lit(s.as_of_iso).cast("timestamp"))
        stored = existing(lambda: hist.read_history(spark, store))
        if stored is not None:
            history = history.unionByName(stored.drop("contact_day"))
        out = RunOutputs(f"{root}/{day:%Y%m%d}")
        cands = audience.pending_credits_audience(src, s, ordered=False)
        run_campaign(spark, cands, PENDING_CREDITS, s, history, out, AcceptingTransport(), history_store=store)
        outcomes.append(spark.read.parquet(out.outcomes).withColumn("extract_day", F.lit(day)))
        day += dt.timedelta(days=1)
    result = outcomes[0]
    for o in outcomes[1:]:
        result = result.unionByName(o)
    return result.select("extract_day", "ban", "channel_type", "status", "reason_code", "transaction_id")


def daily_outreach_run(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS,
                       transport: Transport | None = None) -> DataFrame:
    """One scheduled run of both campaigns, gathered, consumed and reconciled.

    Gathers both audiences into the work-message table, consumes the table
    with the work stream (open, parse, route, render, suppress, hand off,
    record), then reconciles the gathered accounts with what became of them. An account reached on any channel is eligible,
    one without a channel excluded; a rejected message counts as an error.
    """
    src = _src(spark, tables_dir)
    root = scratch_path(spark, "daily-run")
    table = f"{root}/messages"
    gathered = gather(spark, tables_dir, [PENDING_CREDITS, PROMOTION_EXPIRY], table, f"{root}/runs", settings)
    outputs = ws.StreamOutputs(f"{root}/out")
    ws.run_work_stream(spark, table, f"{root}/checkpoint", outputs, settings, transport or AcceptingTransport(), src.contact_history)
    rank = F.when(F.col("status") == hist.CONTACTED, 3).when(F.col("status") == hist.SUPPRESSED, 2).otherwise(1)
    served = spark.read.parquet(outputs.outcomes).filter(F.col("transaction_id").isNotNull())
    results = served.groupBy(F.col("work_key").alias("idempotency_key")).agg(F.max(rank).alias("_rank"))
    rejected = spark.read.parquet(outputs.rejected).select(F.col("message_id").alias("idempotency_key"), F.lit(1).alias("_bad")).distinct()
    accounts = (gathered.select("run_id", "campaign_id", "idempotency_key").distinct()
                .join(results, "idempotency_key", "left").join(rejected, "idempotency_key", "left")
                .withColumn("_rank", F.coalesce("_rank", "_bad", F.lit(0))))
    names = ("excluded_count", "error_count", "suppressed_count", "eligible_count")
    counts = accounts.groupBy("run_id", "campaign_id").agg(
        F.count(F.lit(1)).alias("input_count"), *[F.count_if(F.col("_rank") == i).alias(n) for i, n in enumerate(names)])
    return counts.select(
        "run_id", "campaign_id", "input_count", "eligible_count", "excluded_count", "suppressed_count", "error_count",
        F.when(F.col("error_count") == 0, F.lit("COMPLETED")).otherwise(F.lit("FAILED")).alias("status"))
