"""Campaign runs and the work stream on small candidates built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from billreach.operators import history as hist
from billreach.operators import messages as msg
from billreach.plans.campaigns import RunOutputs, run_campaign
from billreach.settings import DEFAULT_SETTINGS, PENDING_CREDITS
from billreach.streaming import work_stream as ws
from billreach.streaming.account_state import AccountDelivery

S = DEFAULT_SETTINGS
CREDIT = "struct<promo_id:string,phone_number:string,srv_accs_id:bigint,credit_amount:decimal(18,2)," \
         "effective_date:date,added_date:date>"
PENDING_DDL = ("ban string, acct_id bigint, curr_fan_id string, platform_handler string, current_credit_count bigint, "
               "bill_cycle_id int, bill_close_day int, cg_email string, cg_first_nm string, cg_phone_nbr string, "
               f"cg_profile_slid string, cg_fn_ind boolean, credit_details array<{CREDIT}>")
HISTORY_DDL = ("event_id string, ban_hash string, campaign_id string, channel_type string, status string, "
               "reason_code string, transaction_id string, contact_ts timestamp, created_ts timestamp")


def candidates(spark, bans):
    item = ("P1", "5550002718", 1, Decimal("-25.00"), dt.date(2026, 9, 1), dt.date(2026, 9, 15))
    rows = [(b, i, "42", "HUB", 1, 3, 20, f"u{i}@example.com", "Ann", "5551230000", None, False, [item])
            for i, b in enumerate(bans, start=1)]
    return spark.createDataFrame(rows, PENDING_DDL)


def _publish(spark, cands, table, run_id):
    env = msg.work_message_build(cands, run_id, PENDING_CREDITS, S.domain)
    msg.publish(msg.message_rows(env, S.seal_key, run_id), table)


def test_gather_skips_inactive_and_records_runs(spark, sf001, tmp_path):
    from billreach.plans.message_jobs import gather

    table, runs = str(tmp_path / "messages"), str(tmp_path / "runs")
    assert gather(spark, sf001, ["AUTOPAY_DISCOUNT_EXPIRY", "NO_SUCH_CAMPAIGN"], table, runs, S).count() == 0
    out = gather(spark, sf001, [PENDING_CREDITS], table, runs, S)
    n = out.count()
    assert n > 0 and out.select("correlation_id").distinct().count() == n
    run = spark.read.parquet(runs).collect()
    assert [(r.campaign_id, r.input_count) for r in run] == [(PENDING_CREDITS, n)]
    stored = spark.read.parquet(table)
    assert stored.count() == n and stored.filter(F.col("content_type") != "application/json").count() == 0
    opened = msg.message_open(stored, S.seal_key, token="body").filter("ok").count()
    assert opened == n


def test_daily_run_counts_reconcile(spark, sf001):
    from billreach.plans.run_jobs import daily_outreach_run

    rows = daily_outreach_run(spark, sf001).collect()
    assert {r.campaign_id for r in rows} == {PENDING_CREDITS, "PROMOTION_EXPIRY"}
    for r in rows:
        assert r.input_count == r.eligible_count + r.excluded_count + r.suppressed_count + r.error_count
        assert r.status == "COMPLETED" and r.run_id == S.run_id


def test_replay_never_contacts_an_account_twice_in_the_window(spark, sf001):
    from billreach.plans.run_jobs import suppression_replay

    rows = suppression_replay(spark, sf001, first_day=dt.date(2026, 9, 12), last_day=dt.date(2026, 9, 15)).collect()
    contacted = {}
    for r in rows:
        if r.status == "CONTACTED":
            contacted.setdefault(r.ban, set()).add(r.extract_day)
    assert rows and all(len(days) == 1 for days in contacted.values())
    held = [r for r in rows if r.status == "SUPPRESSED"]
    assert all(r.reason_code for r in held)


def test_without_a_gateway_nothing_counts_as_contacted(spark, tmp_path):
    out = RunOutputs(str(tmp_path / "a"))
    rows = run_campaign(spark, candidates(spark, ["100000000001"]), PENDING_CREDITS, S, None, out).collect()
    assert {r.status for r in rows} == {"PENDING"} and spark.read.text(out.payloads).count() == 2
    assert hist.read_history(spark, out.history).count() == 0


def test_failed_send_is_delivered_again_and_holds_nothing(spark, tmp_path):
    table, outputs, ckpt = str(tmp_path / "messages"), ws.StreamOutputs(str(tmp_path / "out")), str(tmp_path / "ckpt")
    _publish(spark, candidates(spark, ["100000000001"]), table, "run-a")

    def at_second_try(delivery):
        return (503 if delivery.number == 1 else 202), "{}"

    for _ in range(2):
        ws.run_work_stream(spark, table, ckpt, outputs, S, at_second_try)
        assert {r.status for r in ws.stream_results(spark, outputs).collect()} == {"CONTACTED"}
        assert spark.read.parquet(outputs.outcomes).count() == 4 and spark.read.parquet(outputs.dead_letters).count() == 0
        assert spark.read.text(outputs.payloads).count() == 2
    assert hist.read_history(spark, outputs.history).filter("status = 'CONTACTED'").count() == 2


def test_hopeless_messages_become_dead_letters_also_after_a_restart(spark, tmp_path):
    table, outputs, ckpt = str(tmp_path / "messages"), ws.StreamOutputs(str(tmp_path / "out")), str(tmp_path / "ckpt")
    _publish(spark, candidates(spark, ["100000000001", "100000000002", "100000000003"]), table, S.run_id)

    def answer(delivery):
        return {"1": 503, "2": 400}.get(delivery.account_id, 202), "{}"

    def stops(delivery):
        raise ConnectionError("the gateway is down")

    batch = spark.read.schema(ws.MESSAGE_SCHEMA).parquet(table)
    ws.prepare_batch(spark, batch, 0, outputs, S)
    assert ws.deliver_ready_work(spark, f"{ckpt}/deliveries", outputs, S, stops, None)
    empty = str(tmp_path / "no-messages")
    batch.limit(0).write.parquet(empty)
    ws.run_work_stream(spark, empty, ckpt, outputs, S, answer)
    dead = spark.read.parquet(outputs.dead_letters).collect()
    assert sorted((r.account_id, r.channel_type, r.delivery, r.reason_code) for r in dead) == [
        ("1", "EMAIL", 5, "HTTP_503"), ("1", "SMS", 5, "HTTP_503"), ("2", "EMAIL", 2, "HTTP_400"), ("2", "SMS", 2, "HTTP_400")]
    records = {r.customer_id: tuple(r)[5:] for r in ws.account_records(spark.read.parquet(outputs.outcomes)).collect()}
    assert records == {"1": (5, "HANDOFF_FAILED", "FAILED", None, "HTTP_503"), "2": (2, "HANDOFF_FAILED", "FAILED", None, "HTTP_400"),
                       "3": (2, "HANDED_OFF", "HANDED_OFF", None, None)}
    contacted = hist.read_history(spark, outputs.history).filter("status = 'CONTACTED'")
    assert sorted(r.channel_type for r in contacted.collect()) == ["EMAIL", "SMS"]


class CountedState(dict):
    """A map state that counts how often it is asked or changed."""

    calls = 0

    def __getattribute__(self, name):
        if name in ("iterator", "containsKey", "getValue", "updateValue"):
            self.calls += 1
        return super().__getattribute__(name)

    def iterator(self):
        return iter(list(self.items()))

    containsKey, getValue, updateValue = dict.__contains__, dict.__getitem__, dict.__setitem__


def test_a_delivery_reads_and_writes_the_state_of_its_account_once():
    """Each access is a call to another process, so their number decides how long many accounts take."""
    states = []

    def new_state(*_):
        states.append(CountedState())
        return states[-1]

    channels = [{"channel_type": c, "transaction_id": f"w-{c.lower()}", "payload": "{}"} for c in ("EMAIL", "SMS")]
    item = Row(campaign_id=PENDING_CREDITS, run_id="r", ban="1", ban_hash="h", account_id="1", fan="42", work_key="w", manual_run=False,
               enqueued_ts=S.as_of, delivery=1, contact_us=None, contact_reason=None, channels=channels)
    processor = AccountDelivery(lambda delivery: (202, "{}"), [PENDING_CREDITS], 0, 1, 30)
    processor.init(SimpleNamespace(getMapState=new_state))
    sent = [[r.status_code for r in processor.handleInputRows(("h",), iter([item]), None)] for _ in range(2)]
    assert sent == [[202, 202], []]
    assert sum(state.calls for state in states) == 3


def test_gather_on_a_day_without_candidates(spark, sf001, tmp_path):
    from billreach.plans.message_jobs import gather

    quiet = S.replace(extract_day=dt.date(2020, 1, 1))
    assert gather(spark, sf001, [PENDING_CREDITS], str(tmp_path / "messages"), str(tmp_path / "runs"), quiet).count() == 0
    run = spark.read.parquet(str(tmp_path / "runs")).first()
    assert (run.input_count, run.status) == (0, "COMPLETED") and run.start_ts < run.end_ts


def test_earliest_copy_wins_whatever_arrives_first(spark, tmp_path):
    schema = "idempotency_key string, ban string, enqueued_ts timestamp"
    for name, hour in (("first", 9), ("second", 8)):
        row = [("k", name, dt.datetime(2026, 9, 16, hour))]
        spark.createDataFrame(row, schema).coalesce(1).write.parquet(str(tmp_path / "in" / name))
        out = ws.dedupe_message_stream(spark, str(tmp_path / "in" / "*"), schema, str(tmp_path / "ckpt"), str(tmp_path / "kept"))
    assert [(r.ban, r.duplicates) for r in out.collect()] == [("second", 1)]


def test_contact_takes_each_channel_from_where_it_is(spark):
    from billreach.plans.audience import best_contact

    rows = [("1", None, "a@example.com", None, "Ann", None), ("1", None, None, "5551230000", None, None)]
    df = spark.createDataFrame(rows, "ban string, cg_profile_slid string, cg_email string, cg_phone_nbr string, cg_first_nm string, "
                                     "cg_fn_ind boolean")
    (got,) = best_contact(df, ["ban"]).collect()
    assert (got.cg_email, got.cg_phone_nbr) == ("a@example.com", "5551230000")
    assert got.row_channels == 1


def test_channel_count_is_that_of_the_fullest_row(spark):
    from billreach.plans.history_jobs import audience_records

    served = spark.createDataFrame([("1", c, "CONTACTED") for c in ("EMAIL", "SMS")], "ban string, channel_type string, status string")
    cands = spark.createDataFrame([("1", 1, "42", 1), ("2", 2, "42", 0)], "ban string, acct_id long, curr_fan_id string, row_channels int")
    got = {r.ban: (r.channel_count, r.handoff_status) for r in audience_records(served, cands, "PROMOTION_EXPIRY", S).collect()}
    assert got == {"1": (1, "HANDED_OFF"), "2": (0, "PENDING")}


def test_append_reads_only_the_days_of_its_events(spark, tmp_path):
    rows = [(f"{campaign}{day}", "k", campaign, "EMAIL", "CONTACTED", None, None, dt.datetime(2026, 9, day, 12), dt.datetime(2026, 9, day, 12))
            for day, campaign in ((1, "A"), (2, "A"), (2, "B"), (9, "A"))]
    events, store = spark.createDataFrame(rows, HISTORY_DDL), str(tmp_path / "history")
    hist.write_history(hist.history_append_frame(events, None), store)
    second = events.filter("event_id = 'A2'")
    known = hist.repeatable(hist.read_history(spark, store), second)
    assert [r.event_id for r in known.collect()] == ["A2"]
    plan = known._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2026-09-02" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert hist.history_append_frame(second, known).count() == 0


def test_run_processed_twice_stores_each_event_once(spark, sf001):
    from billreach.plans.audit_jobs import history_events_replay
    from billreach.plans.history_jobs import history_events

    columns = ["ban_hash", "channel_type", "status", "reason_code"]
    replayed = history_events_replay(spark, sf001).collect()
    once = history_events(spark, sf001).select(columns).collect()
    assert {r.stored_copies for r in replayed} == {1}
    assert sorted(repr([r[c] for c in columns]) for r in replayed) == sorted(repr(list(r)) for r in once)


def test_breach_names_the_latest_contact_of_another_run(spark):
    from billreach.plans.audit_jobs import suppression_breaches

    day = dt.datetime(2026, 6, 1, 8, tzinfo=dt.timezone.utc)
    events = [("a", "r1:x", 0), ("b", "r2:x", 10), ("c", "r2:y", 10), ("d", "r2:z", 12), ("e", None, 42), ("f", "r3:x", 73)]
    history = spark.createDataFrame(
        [(e, "h", "PENDING_CREDITS", "EMAIL", "CONTACTED", t, day + dt.timedelta(days=n)) for e, t, n in [*events, events[1]]],
        "event_id string, ban_hash string, campaign_id string, channel_type string, status string, transaction_id string, "
        "contact_ts timestamp")
    found = suppression_breaches(history, "PENDING_CREDITS", 30).collect()
    assert sorted((r.event_id, r.previous_event_id) for r in found) == [("b", "a"), ("c", "a"), ("d", "a"), ("e", "d")]
