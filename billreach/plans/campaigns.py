"""Campaign processing: candidates to payloads, hand-off, history and audience records.

One run of a campaign is a handful of Spark jobs:

1. render: resolve contacts, check suppression (pending credits only),
   fan out channels and render payloads (one lazy plan);
2. hand off: send the rendered payloads and write the gateway results once;
3. record: derive outcome events with deterministic ids, append the ones
   the history store lacks, write the run's payload lines and outcomes.

Every write goes to a fresh folder of the run, and history appends skip
event ids already stored, so a replay of a run adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billreach.functions.crypto import ban_hash
from billreach.functions.frames import existing, materialize
from billreach.operators import history as hist
from billreach.operators.delivery import HANDED_OFF, Transport, delivery_handoff, error_code, handoff_classify
from billreach.operators.payloads import EMAIL, SMS, campaign_payloads, channel_fanout, idempotency_key
from billreach.operators.rules import SUPPRESSION_REASON_DEFAULT, contact_resolve
from billreach.settings import PENDING_CREDITS, PROMOTION_EXPIRY, RunSettings

#: Status of payloads that were rendered but not handed to a gateway.
PENDING = "PENDING"
OUTCOME_COLUMNS = ["ban_hash", "campaign_id", "channel_type", "status", "reason_code", "transaction_id", "payload"]


@dataclass(frozen=True)
class CampaignRules:
    """What differs between campaigns: suppression, BAN hashing in the account profile."""

    campaign_id: str
    suppress: bool
    hash_profile_ban: bool


CAMPAIGNS = {
    PENDING_CREDITS: CampaignRules(PENDING_CREDITS, suppress=True, hash_profile_ban=True),
    PROMOTION_EXPIRY: CampaignRules(PROMOTION_EXPIRY, suppress=False, hash_profile_ban=False),
}


def prepare_work(candidates: DataFrame, campaign_id: str, settings: RunSettings,
                 run_id=None) -> DataFrame:
    """Candidates with resolved contact, history key, work key and ``manual_run``.

    The work key is the idempotency key that came with the work, else one
    derived from run, campaign and account.
    """
    run = F.col("run_id") if run_id is None and "run_id" in candidates.columns else F.lit(run_id or settings.run_id)
    key = idempotency_key(run, campaign_id, F.col("ban"), F.col("acct_id"))
    if "idempotency_key" in candidates.columns:
        key = F.coalesce(F.nullif(F.col("idempotency_key"), F.lit("")), key)
    manual = F.col("manual_run") if "manual_run" in candidates.columns else F.lit(None).cast("boolean")
    return contact_resolve(candidates).withColumns({
        "ban_hash": ban_hash("ban", settings.hash_key),
        "work_key": key,
        "manual_run": F.coalesce(manual, F.lit(False)),
    })


def render(work: DataFrame, campaign_id: str, settings: RunSettings, history: DataFrame | None,
           skip_suppression: bool = False) -> DataFrame:
    """Per account and channel: suppression outcome or a rendered payload.

    Suppressed accounts yield one SUPPRESSED row per channel (email and SMS,
    whatever contacts they have) and no payload; other accounts yield one
    row per available channel with its payload. Work of a manual run is never
    suppressed.
    """
    rules = CAMPAIGNS[campaign_id]
    if rules.suppress and history is not None and not skip_suppression:
        work = hist.suppression_check(work, history, campaign_id, settings.as_of, settings.suppression_window_days,
                                      work_key="work_key")
        work = work.withColumn("suppressed", F.col("suppressed") & ~F.col("manual_run"))
    else:
        work = work.withColumns({"suppressed": F.lit(False), "suppression_reason": F.lit(None).cast("string")})
    live = work.filter(~F.col("suppressed"))
    channels = campaign_payloads(channel_fanout(live, F.col("work_key")), campaign_id, settings)
    sent = channels.select("ban", "ban_hash", F.lit(campaign_id).alias("campaign_id"), "channel_type", "address",
                           F.lit(None).cast("string").alias("reason_code"), "transaction_id", "payload",
                           F.lit(False).alias("suppressed"), "manual_run", "work_key")
    both = F.array(F.struct(F.lit(EMAIL).alias("c"), F.lit("-email").alias("s")),
                   F.struct(F.lit(SMS).alias("c"), F.lit("-sms").alias("s")))
    held = (work.filter(F.col("suppressed")).withColumn("_ch", F.explode(both))
            .select("ban", "ban_hash", F.lit(campaign_id).alias("campaign_id"),
                    F.col("_ch.c").alias("channel_type"), F.lit(None).cast("string").alias("address"),
                    F.col("suppression_reason").alias("reason_code"),
                    F.concat(F.col("work_key"), F.col("_ch.s")).alias("transaction_id"),
                    F.lit(None).cast("string").alias("payload"), F.lit(True).alias("suppressed"),
                    "manual_run", "work_key"))
    return sent.unionByName(held)


def to_send(rendered: DataFrame, channels: tuple[str, ...] = (EMAIL, SMS)) -> DataFrame:
    """The payloads that go to the gateway, which serves ``channels``; those of manual runs are only written."""
    return rendered.filter(F.col("payload").isNotNull() & ~F.col("manual_run") & F.col("channel_type").isin(*channels))


def outcomes(rendered: DataFrame, handoff: DataFrame | None) -> DataFrame:
    """Status per channel row: SUPPRESSED, CONTACTED after an accepted hand-off, FAILED, or PENDING if never sent."""
    if handoff is None:
        status = F.when(F.col("suppressed"), F.lit(hist.SUPPRESSED)).otherwise(F.lit(PENDING))
        return rendered.withColumn("status", status).withColumn("handoff_outcome", F.lit(None).cast("string"))
    h = handoff_classify(handoff).select(
        F.col("transaction_id").alias("_tid"), F.col("outcome").alias("handoff_outcome"),
        error_code("status_code", "error").alias("_error"))
    r = rendered.join(h, F.col("transaction_id") == F.col("_tid"), "left").drop("_tid")
    status = (F.when(F.col("suppressed"), F.lit(hist.SUPPRESSED))
              .when(F.col("handoff_outcome").isNull(), F.lit(PENDING))
              .when(F.col("handoff_outcome") == HANDED_OFF, F.lit(hist.CONTACTED))
              .otherwise(F.lit(hist.FAILED)))
    reason = F.when(F.col("suppressed"), F.col("reason_code")).when(
        F.col("handoff_outcome") != HANDED_OFF, F.col("_error"))
    return r.withColumns({"status": status, "reason_code": reason}).drop("_error")


def history_events(outcome_rows: DataFrame, contact_ts) -> DataFrame:
    """History events of a run's outcomes, with derived ids so replays collide; pending rows have none."""
    return outcome_rows.filter(F.col("status") != PENDING).select(
        hist.event_id(F.col("campaign_id"), F.col("transaction_id"), F.col("channel_type"), F.col("status"))
        .alias("event_id"),
        "ban_hash", "campaign_id", "channel_type", "status", "reason_code", "transaction_id",
        contact_ts.alias("contact_ts"), contact_ts.alias("created_ts"))


@dataclass
class RunOutputs:
    """Folders one campaign run writes."""

    root: str

    @property
    def work(self) -> str:
        return f"{self.root}/work"

    @property
    def handoff(self) -> str:
        return f"{self.root}/handoff"

    @property
    def payloads(self) -> str:
        return f"{self.root}/payloads"

    @property
    def manual_payloads(self) -> str:
        return f"{self.root}/manual-payloads"

    @property
    def outcomes(self) -> str:
        return f"{self.root}/outcomes"

    @property
    def history(self) -> str:
        return f"{self.root}/history"


def run_campaign(spark: SparkSession, candidates: DataFrame, campaign_id: str, settings: RunSettings,
                 history: DataFrame | None, outputs: RunOutputs, transport: Transport | None = None,
                 history_store: str | None = None, handoff_partitions: int | None = None,
                 channels: tuple[str, ...] = (EMAIL, SMS)) -> DataFrame:
    """Process one campaign run end to end and return its outcome rows (read back).

    The prepared work is written once, so the audience is computed once
    however many steps read it. ``history`` is the history suppression reads;
    new events go to ``history_store`` (default: the run's folder) unless an
    event id is already in either. Without a ``transport`` nothing is sent:
    payloads are written and stay PENDING, and no contact is recorded. So it is
    for channels that the transport does not serve and for candidates marked
    ``manual_run``, whose payload lines have an output of their own.
    """
    work = materialize(prepare_work(candidates, campaign_id, settings), outputs.work)
    rendered = materialize(render(work, campaign_id, settings, history), f"{outputs.root}/rendered")
    handoff = transport and materialize(delivery_handoff(to_send(rendered, channels), transport, handoff_partitions), outputs.handoff)
    result = materialize(outcomes(rendered, handoff).select(*OUTCOME_COLUMNS, "ban", "handoff_outcome", "manual_run"),
                         outputs.outcomes)
    lines = rendered.filter(F.col("payload").isNotNull())
    lines.filter(~F.col("manual_run")).select("payload").write.mode("overwrite").text(outputs.payloads)
    if "manual_run" in candidates.columns:
        lines.filter("manual_run").select("payload").write.mode("overwrite").text(outputs.manual_payloads)
    store = history_store or outputs.history
    events = history_events(result, F.lit(settings.as_of_iso).cast("timestamp"))
    known = [df for df in (history, existing(lambda: hist.read_history(spark, store)) if history_store else None) if df is not None]
    hist.write_history(hist.history_append_frame(events, events_of_day(known, settings, campaign_id)), store)
    return result.select(*OUTCOME_COLUMNS)


def events_of_day(histories: list[DataFrame], settings: RunSettings, campaign_id: str | None = None) -> DataFrame | None:
    """Ids of the events recorded for the run's own day, the only ones its new events can repeat.

    The day and campaign are constants, so of a stored history only those
    partitions are read.
    """
    day = F.to_date(F.lit(settings.as_of_iso).cast("timestamp"))
    found = None
    for history in histories:
        at = F.col("contact_day") if "contact_day" in history.columns else F.to_date("contact_ts")
        rows = history.filter(at == day)
        if campaign_id:
            rows = rows.filter(F.col("campaign_id") == campaign_id)
        rows = rows.select("event_id")
        found = rows if found is None else found.unionByName(rows)
    return found
