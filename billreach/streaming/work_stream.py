"""Structured Streaming runners of the campaign transforms.

``run_work_stream`` takes work messages to the gateway in two streams. The
first opens, parses and routes each micro-batch of the message table, collapses
repeated idempotency keys, looks up when their accounts were contacted last and
renders a payload per channel into a table of ready work. The second keeps a state per campaign and account
(:mod:`billreach.streaming.account_state`), which holds work of accounts
contacted lately and hands the rest over. A message whose hand-off failed goes
back to the ready work with its delivery count; one that is hopeless, or failed
too often, goes to the dead letters. Outputs of a batch go to folders named by
batch id, so a batch repeated after a restart replaces what it had written.

``ingest_history_stream`` reads history events as a stream and keeps each
event once: replays are dropped against the store's partitions for the
batch's campaigns and days, so nothing is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billreach.functions.frames import earliest, existing, keep_greatest, materialize, materialize_once, with_fields_of
from billreach.operators import history as hist
from billreach.operators.delivery import FAILED, HANDED_OFF, Transport, error_code, final_status, handoff_classify
from billreach.operators.messages import message_open, work_message_parse
from billreach.operators.payloads import EMAIL, SMS, campaign_payloads
from billreach.operators.routing import REGISTERED_CAMPAIGNS, campaign_route
from billreach.plans import audience
from billreach.plans.campaigns import CAMPAIGNS, PENDING, events_of_day, history_events, prepare_work
from billreach.schemas import SOURCE_FIELDS
from billreach.settings import RunSettings
from billreach.sources.candidates import CANDIDATE_FIELDS, ITEM_COLUMN, _item_array
from billreach.streaming.account_state import READY_SCHEMA, RESULT_SCHEMA, AccountDelivery, Send

MESSAGE_SCHEMA = ("message_id string, correlation_id string, content_type string, body string, "
                  "publish_id string, enqueued_ts timestamp, campaign_id string")

#: Hand-offs tried for one message before it counts as dead.
MAX_DELIVERIES = 5


@dataclass(frozen=True)
class StreamOutputs:
    root: str

    @property
    def outcomes(self) -> str:
        return f"{self.root}/outcomes"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"

    @property
    def ready(self) -> str:
        return f"{self.root}/ready"

    @property
    def audience(self) -> str:
        return f"{self.root}/audience"

    @property
    def dead_letters(self) -> str:
        return f"{self.root}/dead-letters"

    @property
    def payloads(self) -> str:
        return f"{self.root}/payloads"

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def handoff(self) -> str:
        return f"{self.root}/handoff"


def context_candidates(work: DataFrame, campaign_id: str) -> DataFrame:
    """Typed candidate columns from the envelope's upper-case ``source_context`` JSON."""
    fields = CANDIDATE_FIELDS[campaign_id]
    item_col = ITEM_COLUMN[campaign_id]
    ddl = ", ".join(f"`{n.upper()}` {(_item_array(campaign_id, True) if n == item_col else t)}" for n, t in fields)
    base = work.select("run_id", "idempotency_key", "message_id", "enqueued_ts", "manual_run", "source_context")
    parsed = with_fields_of(base, F.from_json("source_context", ddl))
    cols = []
    for n, t in fields:
        c = F.col(f"`{n.upper()}`")
        if n == item_col:
            c = c.cast(_item_array(campaign_id, False))
        cols.append(c.alias(n))
    return parsed.select("run_id", "idempotency_key", "message_id", "enqueued_ts", "manual_run", *cols)


def open_and_route(batch: DataFrame, key_b64: str) -> tuple[DataFrame, DataFrame]:
    """Accepted work rows and rejected messages (with a reason) of one batch."""
    opened = message_open(batch, key_b64, token="body").withColumnRenamed("body", "raw")
    parsed = work_message_parse(opened.withColumnRenamed("campaign_id", "_msg_campaign"), "raw")
    routed = campaign_route(parsed)
    reason = (F.when(F.col("raw").isNull(), F.lit("UNOPENABLE"))
              .when(F.col("error").isNotNull(), F.col("error"))
              .when(F.col("unrouted"), F.lit("UNKNOWN_CAMPAIGN")))
    routed = routed.withColumn("reject_reason", reason)
    rejected = routed.filter(F.col("reject_reason").isNotNull()).select(
        "message_id", "_msg_campaign", "reject_reason", "enqueued_ts")
    good = routed.filter(F.col("reject_reason").isNull())
    return good, rejected


def earliest_per_key(candidates: DataFrame) -> DataFrame:
    """One work row per idempotency key: the earliest enqueued copy.

    Copies enqueued together (a BAN the audience repeated) are told apart by
    the same rule the batch path uses, so stream and batch pick the same row.
    """
    return audience.one_row_per_ban(candidates, keys=("idempotency_key",), first=(earliest(F.col("enqueued_ts")),))


def ready_work(work: DataFrame, campaign_id: str, settings: RunSettings, history: DataFrame | None = None) -> DataFrame:
    """One row per work item with the rendered payload of each channel that its account has.

    Where the campaign suppresses, ``history`` gives the account's latest contact by other work.
    """
    rows = prepare_work(earliest_per_key(context_candidates(work, campaign_id)), campaign_id, settings)
    contact_us, contact_reason = F.lit(None).cast("long"), F.lit(None).cast("string")
    if CAMPAIGNS[campaign_id].suppress and history is not None:
        rows = hist.with_last_contact(rows, history, campaign_id, settings.as_of, settings.suppression_window_days, work_key="work_key")
        contact_us, contact_reason = F.unix_micros("last_contact.contact_ts"), F.col("last_contact.reason_code")
    found = []
    for channel, address in ((EMAIL, "email"), (SMS, "phone")):
        rows = campaign_payloads(rows.withColumns({
            "channel_type": F.lit(channel), "address": F.col(address),
            "transaction_id": F.concat("work_key", F.lit(f"-{channel.lower()}"))}), campaign_id, settings)
        found.append(f"_{channel}")
        rows = rows.withColumn(found[-1], F.when(F.col("address").isNotNull(), F.struct("channel_type", "transaction_id", "payload")))
    return rows.select(
        F.lit(campaign_id).alias("campaign_id"), "run_id", "ban", "ban_hash", F.col("acct_id").cast("string").alias("account_id"),
        F.col("curr_fan_id").alias("fan"), "work_key", "manual_run", "enqueued_ts", F.lit(1).alias("delivery"),
        contact_us.alias("contact_us"), contact_reason.alias("contact_reason"), F.array_compact(F.array(*found)).alias("channels"))


def prepare_batch(spark: SparkSession, batch: DataFrame, batch_id: int, outputs: StreamOutputs, settings: RunSettings,
                  history_base: DataFrame | None = None) -> None:
    """Turn one micro-batch of messages into ready work and rejected messages."""
    good, rejected = open_and_route(batch, settings.seal_key)
    rejected.write.mode("overwrite").parquet(f"{outputs.rejected}/batch={batch_id}")
    stored = existing(lambda: hist.read_history(spark, outputs.history))
    histories = [h.select(*hist.HISTORY_COLUMNS) for h in (history_base, stored) if h is not None]
    history = reduce(DataFrame.unionByName, histories) if histories else None
    materialize_once(spark, lambda: reduce(DataFrame.unionByName, (
        ready_work(good.filter(F.col("route") == campaign_id), campaign_id, settings, history) for campaign_id in REGISTERED_CAMPAIGNS)),
        f"{outputs.ready}/prepared-{batch_id}")


def delivery_outcomes(answered: DataFrame) -> DataFrame:
    """Status and reason of each delivered channel, and whether it goes ``back`` to be delivered again."""
    sent = F.col("status_code").isNotNull() | F.col("error").isNotNull()
    status = (F.when(F.col("suppressed"), F.lit(hist.SUPPRESSED)).when(~sent, F.lit(PENDING))
              .when(F.col("outcome") == HANDED_OFF, F.lit(hist.CONTACTED)).otherwise(F.lit(hist.FAILED)))
    failed = F.col("status") == hist.FAILED
    return handoff_classify(answered).withColumn("status", status).withColumns({
        "reason_code": F.when(failed, error_code("status_code", "error")).otherwise(F.col("reason_code")),
        "back": failed & (F.col("outcome") == FAILED) & (F.col("delivery") < MAX_DELIVERIES)})


def record_batch(spark: SparkSession, answered: DataFrame, batch_id: int, outputs: StreamOutputs, settings: RunSettings,
                 history_base: DataFrame | None) -> bool:
    """Write what a micro-batch of deliveries led to; true if some of them go back.

    The deliveries are written before anything else reads them, so they run once.
    """
    folder = f"batch_id={batch_id}"
    rows = delivery_outcomes(materialize(answered, f"{outputs.handoff}/{folder}"))
    result = materialize(rows.select(
        "campaign_id", "run_id", "ban", "ban_hash", "account_id", "fan", "channel_type", "status", "reason_code", "transaction_id",
        "work_key", "delivery"), f"{outputs.outcomes}/{folder}")
    (rows.filter(F.col("payload").isNotNull() & (F.col("delivery") == 1)).select("payload")
     .write.mode("overwrite").text(f"{outputs.payloads}/{folder}"))
    (rows.filter((F.col("status") == hist.FAILED) & ~F.col("back"))
     .select("campaign_id", "run_id", "ban", "account_id", "work_key", "channel_type", "transaction_id", "payload", "delivery", "reason_code")
     .write.mode("overwrite").parquet(f"{outputs.dead_letters}/{folder}"))
    again = rows.filter("back").withColumn("delivery", F.col("delivery") + 1).groupBy(
        "campaign_id", "run_id", "ban", "ban_hash", "account_id", "fan", "work_key", "manual_run", "enqueued_ts", "delivery").agg(
        F.collect_list(F.struct("channel_type", "transaction_id", "payload")).alias("channels"))
    returned = not materialize(again, f"{outputs.ready}/returned-{batch_id}").isEmpty()
    events = history_events(result.filter(F.col("channel_type").isNotNull()), F.lit(settings.as_of_iso).cast("timestamp"))
    known = [h for h in (history_base, existing(lambda: hist.read_history(spark, outputs.history))) if h is not None]
    hist.write_history(hist.history_append_frame(events, events_of_day(known, settings)), outputs.history)
    return returned


@contextmanager
def _settings_for_state(spark: SparkSession) -> Iterator[None]:
    """State with expiry needs this store; without empty batches a stream over what is available comes to an end."""
    wanted = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              "spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def deliver_ready_work(spark: SparkSession, checkpoint: str, outputs: StreamOutputs, settings: RunSettings, send: Send | None,
                       history_base: DataFrame | None) -> bool:
    """Deliver all ready work once; true if some of it went back."""
    as_of_us = int(settings.as_of.timestamp() * 1_000_000)
    days = settings.suppression_window_days
    processor = AccountDelivery(send, [c for c, rules in CAMPAIGNS.items() if rules.suppress], as_of_us - days * 86_400_000_000, as_of_us, days)
    results = spark.readStream.schema(READY_SCHEMA).parquet(f"{outputs.ready}/*[0-9]").groupBy("campaign_id", "ban_hash").transformWithState(
        processor, RESULT_SCHEMA, "Append", "ProcessingTime")
    returned = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        returned.append(record_batch(spark, batch, batch_id, outputs, settings, history_base))

    with _settings_for_state(spark):
        query = (results.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
                 .outputMode("append").trigger(availableNow=True).start())
        query.awaitTermination()
    return any(returned)


def run_work_stream(spark: SparkSession, message_dir: str, checkpoint: str, outputs: StreamOutputs,
                    settings: RunSettings, transport: Transport | Send | None = None,
                    history_base: DataFrame | None = None, max_files_per_trigger: int | None = None) -> None:
    """Consume every available message file once (``availableNow``), deliver the work and stop.

    Rerunning with the same checkpoint continues after the last committed
    batch, so a stop and restart neither loses nor repeats work. Without a
    ``transport`` payloads are written and stay PENDING. It is an object with
    ``send``, or a function of a ``Delivery``, which also knows the account and
    how often its message was delivered. A message whose hand-off failed is
    delivered again, ``MAX_DELIVERIES`` times at most. ``history_base`` is
    looked up for each message when it is read; contacts made here count as well.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(message_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        prepare_batch(spark, batch, batch_id, outputs, settings, history_base)

    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{checkpoint}/messages")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    send = transport if transport is None or callable(transport) else lambda d: transport.send(d.payload, d.transaction_id)
    while deliver_ready_work(spark, f"{checkpoint}/deliveries", outputs, settings, send, history_base):
        pass


def stream_results(spark: SparkSession, outputs: StreamOutputs) -> DataFrame:
    """The last outcome of every transaction over all batches; a later delivery replaces a failed one."""
    out = spark.read.parquet(outputs.outcomes).filter(F.col("transaction_id").isNotNull())
    return keep_greatest(out, ["transaction_id"], [F.col("delivery")]).select(
        "campaign_id", "ban", "channel_type", "status", "transaction_id")


def account_records(outcomes: DataFrame) -> DataFrame:
    """One audience record per run, campaign and account: final status, why it was held or failed, and deliveries."""
    def if_status(status: str, value: Column) -> Column:
        return F.when(F.col("status") == status, value)

    per = outcomes.groupBy("run_id", "campaign_id", "ban").agg(
        F.max("account_id").alias("customer_id"), F.max("fan").alias("fan"), F.max("delivery").alias("deliveries"),
        F.max(if_status(hist.SUPPRESSED, F.col("reason_code"))).alias("suppression_reason"),
        F.bool_or(F.col("status") == hist.SUPPRESSED).alias("held"), F.bool_or(F.col("status") == hist.CONTACTED).alias("accepted"),
        F.countDistinct(F.when(F.col("status") != PENDING, F.col("channel_type"))).alias("sent"),
        F.max(if_status(hist.FAILED, F.struct("delivery", F.col("channel_type") == EMAIL, "reason_code")))["reason_code"].alias("last_error"))
    return per.select(
        "run_id", "campaign_id", "customer_id", "ban", "fan", "deliveries", *final_status(F.col("held"), F.col("sent"), F.col("accepted")),
        "suppression_reason", F.when(~F.col("held") & ~F.col("accepted"), F.col("last_error")).alias("handoff_error_code"))


HISTORY_DDL = ", ".join(f"{n} {t}" for n, t in SOURCE_FIELDS["contact_history"])


def ingest_history_stream(spark: SparkSession, source_dir: str, checkpoint: str, store: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Append streamed history events to ``store``, each event id once, nothing dropped as late."""
    reader = spark.readStream.schema(HISTORY_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = existing(lambda: hist.read_history(spark, store))
        hist.write_history(hist.history_append_frame(batch, hist.repeatable(stored, batch), stamp_created=False), store)

    (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def collapse_repeats(messages: DataFrame, key: str = "idempotency_key", order: str = "enqueued_ts") -> DataFrame:
    """One row per key, the earliest copy, with ``duplicates`` the number of dropped copies."""
    out = keep_greatest(messages, [key], [earliest(F.col(order))], counts="_copies")
    return out.withColumn("duplicates", F.col("_copies") - 1).drop("_copies")


def dedupe_message_stream(spark: SparkSession, source_dir: str, schema: str, checkpoint: str, kept: str,
                          key: str = "idempotency_key", order: str = "enqueued_ts",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream messages and keep the earliest copy per key across micro-batches.

    Each batch stores its earliest copy per key with the number of copies it
    had, whatever earlier batches hold. The result takes the earliest of
    those, so copies may arrive in any order.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keep_greatest(batch, [key], [earliest(F.col(order))], counts="_copies").write.mode("overwrite").parquet(
            f"{kept}/_batch={batch_id}")

    (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    rows = spark.read.option("basePath", kept).parquet(f"{kept}/_batch=*").drop("_batch")
    copies = F.sum("_copies").alias("_all")
    return (keep_greatest(rows, [key], [earliest(F.col(order))], extra=(copies,))
            .withColumn("duplicates", F.col("_all") - 1).drop("_copies", "_all"))
