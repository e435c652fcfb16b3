"""Reports on what the daily runs decided, each a function of ``(spark, tables_dir)``.

They look back over every extract day, or explain one, so that an operator
can see whom a run missed, contacted too often or told something that later
changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from billreach.functions.crypto import ban_hash
from billreach.functions.normalize import numeric_id, promo_key
from billreach.operators import filters, joins
from billreach.operators import history as hist
from billreach.operators.delivery import AcceptingTransport
from billreach.operators.rules import contact_resolve
from billreach.plans import audience
from billreach.plans.campaigns import RunOutputs, run_campaign
from billreach.plans.extract_jobs import _src
from billreach.session import scratch_path
from billreach.settings import DEFAULT_SETTINGS, PENDING_CREDITS, PROMOTION_EXPIRY, RunSettings

#: Bounds that take in every extract day.
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1), dt.date(9999, 12, 30)

#: Reasons why a line is left out of the pending-credits audience, in the order they are checked.
EXCLUSIONS = ["REGION", "PROMO_ID", "CREDIT_COUNT", "NOT_TRADE_IN", "EXPIRED", "NO_LINE", "NO_ACCOUNT",
              "NO_BILL_CYCLE", "NOT_SMALL_BUSINESS"]
INCLUDED = "INCLUDED"


def _total(amount: str) -> Column:
    return F.sum(F.coalesce(amount, F.lit(0))).cast("decimal(38,2)")


def late_credit_recovery(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS,
                         run_hour: int = 8) -> DataFrame:
    """Accounts that a daily pending-credits run missed because all their credits were loaded after it.

    The run for a day starts at ``run_hour`` on the next one. Contacts and
    platforms play no part, and equal activity rows count once.
    """
    src = _src(spark, tables_dir)
    credits = audience.clean_pending(src, settings.with_day(FIRST_DAY), LAST_DAY).distinct()
    detail = joins.pending_account_join(credits, src.subscription, src.billing_account, src.bill_cycle, settings.region)
    detail = joins.segment_semi_join(detail, filters.segment_fans(src.org_hierarchy))
    run_start = F.date_add("extract_day", 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(run_hour))
    return detail.groupBy("extract_day", F.col("acct_nbr").alias("ban")).agg(
        F.count(F.lit(1)).alias("credit_count"), _total("actvt_amt").alias("credit_amount"),
        F.min("load_dt_tm").alias("first_load_ts")).filter(F.col("first_load_ts") > run_start)


def cancelled_credit_notice(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Credits that a customer was told to expect and that expired afterwards.

    A credit counts as announced if the account was contacted for the
    campaign from the day the credit was added until the day before it was
    cancelled. The amount is what had been added by the last such contact.
    """
    src = _src(spark, tables_dir)
    added = filters.pending_activity_filter(src.pending_activity, FIRST_DAY, settings.region, LAST_DAY)
    added = joins.trade_in_semi_join(added, joins.trade_in_ids(src.promo_credit_rule))
    pair = ["srv_accs_id", "promo_key"]
    cancelled = joins.expired_pairs(src.promo_history, "promo_sts_dt").groupBy(pair).agg(
        F.min("promo_sts_dt").alias("cancelled_on"))
    by_day = added.distinct().groupBy(*pair, "extract_day").agg(_total("actvt_amt").alias("amount"))
    credits = by_day.groupBy(pair).agg(F.min("extract_day").alias("first_day"),
                                       F.collect_list(F.struct("extract_day", "amount")).alias("days")).join(cancelled, pair)

    region = F.col("bill_sys_geo_id") == settings.region
    lines = src.subscription.filter(region).select("srv_accs_id", "acct_id")
    accounts = src.billing_account.filter(region).select("acct_id", F.col("acct_nbr").alias("ban"))
    credits = credits.join(lines, "srv_accs_id").join(accounts, "acct_id").withColumn("ban_hash", ban_hash("ban", settings.hash_key))
    contacts = src.contact_history.filter((F.col("campaign_id") == PENDING_CREDITS) & (F.col("status") == hist.CONTACTED))
    contact_day = F.to_date("contact_ts")
    told = credits.join(contacts.select("ban_hash", "contact_ts"), "ban_hash").filter(
        (contact_day >= F.col("first_day")) & (contact_day < F.col("cancelled_on")))
    told = told.groupBy(*pair, "ban", "cancelled_on").agg(F.max("contact_ts").alias("announced_ts"), F.first("days").alias("days"))
    known = F.filter("days", lambda d: d["extract_day"] <= F.to_date("announced_ts"))
    amount = F.aggregate(known, F.lit(0).cast("decimal(38,2)"), lambda total, d: (total + d["amount"]).cast("decimal(38,2)"))
    return told.select(*pair, "ban", "announced_ts", "cancelled_on", amount.alias("credit_amount"))


def next_bill_backtest(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The next bill that promotion-expiry messages estimate against the bill that came, per load day and account.

    The estimate is the bill current on the day less the promotions' amounts.
    Accounts without a bill on either side of the day are left out; of
    several bills on one date the greatest balance counts.
    """
    src = _src(spark, tables_dir)
    region = F.col("bill_sys_geo_id") == settings.region
    ended = audience.latest_completed_versions(src, settings.with_day(FIRST_DAY), LAST_DAY)
    lines = src.subscription.filter(region).select("srv_accs_id", "acct_id", "curr_fan_id")
    lines = joins.segment_semi_join(lines, filters.segment_fans(src.org_hierarchy))
    ended = (ended.join(lines, ["srv_accs_id", "acct_id"], "left_semi")
             .join(src.billing_account.filter(region), "acct_id", "left_semi")
             .groupBy("extract_day", "acct_id").agg(F.count(F.lit(1)).alias("promo_count"), _total("promo_amt").alias("ending")))
    bills = src.bill_statement.filter(region).select("acct_id", "bl_cyc_dt", F.coalesce("tot_bal_due_amt", F.lit(0)).alias("balance"))
    day, billed = F.unix_date("extract_day"), F.unix_date("bl_cyc_dt")
    out = ended.join(bills, "acct_id").groupBy("extract_day", "acct_id", "promo_count", "ending").agg(
        F.max(F.when(billed <= day, F.struct(billed.alias("at"), "balance"))).alias("current"),
        F.max(F.when(billed > day, F.struct((-billed).alias("at"), "balance"))).alias("next"))
    estimated, actual = F.col("current.balance") - F.col("ending"), F.col("next.balance")
    return out.filter("current is not null and next is not null").select(
        "extract_day", "acct_id", "promo_count", *[c.cast("decimal(38,2)").alias(name) for name, c in [
            ("estimated_total", estimated), ("actual_total", actual), ("difference", actual - estimated)]])


def suppression_breaches(history: DataFrame, campaign_id: str, window_days: int) -> DataFrame:
    """Contacts made although another run had contacted the account within the window.

    Returns each with the latest such earlier contact. Every contact is also
    put in the period after its own, one window long, so an account's
    contacts are compared within two periods at a time, however long its
    history is.
    """
    run = F.coalesce(F.substring_index("transaction_id", ":", 1), F.concat(F.lit(":"), "event_id"))
    contacts = history.filter((F.col("campaign_id") == campaign_id) & (F.col("status") == hist.CONTACTED))
    at = F.unix_micros("contact_ts")
    window = window_days * 86_400_000_000
    period = F.floor(at / window)
    contacts = contacts.dropDuplicates(["event_id"]).select(
        "event_id", "ban_hash", "channel_type", "contact_ts", at.alias("at"), run.alias("run"), period.alias("own"),
        F.explode(F.array(period, period + 1)).alias("period"))

    account = Window.partitionBy("ban_hash", "period")
    event = F.struct("at", "event_id", "contact_ts", "run")
    before = F.lag(event).over(account.orderBy("at", "event_id"))
    contacts = contacts.withColumn("before", before)
    # The latest contact of another run is the one before, or else the one before had the same one.
    other = F.last(F.when(F.col("before.run") != F.col("run"), F.col("before")), ignorenulls=True)
    contacts = contacts.withColumn("other", other.over(account.orderBy("at", "event_id")))
    last = F.max(F.struct("at", "event_id", "contact_ts", "run", "other"))
    contacts = contacts.withColumn("last", last.over(account.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)))
    by_other = F.col("last.run") != F.col("run")

    def previous(field: str) -> Column:
        return F.when(by_other, F.col(f"last.{field}")).otherwise(F.col(f"last.other.{field}"))

    return contacts.filter((F.col("own") == F.col("period")) & (previous("at") >= F.col("at") - window)).select(
        "event_id", "ban_hash", "channel_type", "contact_ts", previous("event_id").alias("previous_event_id"),
        previous("contact_ts").alias("previous_contact_ts"))


def suppression_breach_audit(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Customers contacted again by a later pending-credits run inside the suppression window."""
    return suppression_breaches(_src(spark, tables_dir).contact_history, PENDING_CREDITS, settings.suppression_window_days)


def audience_exclusion_report(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Why each line with credit activity on the extract day is or is not in the pending-credits audience.

    Every activity row gets the first condition it fails, in the order of
    ``EXCLUSIONS``; a line's outcome is that of the row that came furthest.
    """
    src = _src(spark, tables_dir)
    region = F.col("bill_sys_geo_id") == settings.region
    day = src.pending_activity.filter(F.col("actvt_add_dt") == F.lit(settings.extract_day)).select(
        "srv_accs_id", region.alias("in_region"), F.coalesce(F.lower(F.trim("promo_id")) != "null", F.lit(False)).alias("has_promo"),
        (F.col("promo_curr_crdt_cnt_nbr").eqNullSafe(1)).alias("first_credit"), promo_key("promo_id").alias("promo_key"))
    trade_in = joins.trade_in_catalog(src.promo_credit_rule).select(F.col("cpc_promo_id").alias("promo_key"), F.lit(True).alias("trade_in"))
    expired = joins.expired_pairs(src.promo_history).distinct().withColumn("expired", F.lit(True))
    lines = src.subscription.filter(region).select("srv_accs_id", "acct_id", "curr_fan_id", "bl_cyc_id")
    accounts = src.billing_account.filter(region).select("acct_id", "acct_nbr", "bill_mkt_geo_id")
    cycles = src.bill_cycle.select("bl_cyc_id", "bill_mkt_geo_id").distinct().withColumn("cycle", F.lit(True))
    segment = filters.small_business_segment(src.org_hierarchy).select(F.col("fan_id").cast("decimal(38,0)").alias("fan"))
    rows = (day.join(trade_in, "promo_key", "left").join(expired, ["srv_accs_id", "promo_key"], "left")
            .join(lines, "srv_accs_id", "left").join(accounts, "acct_id", "left")
            .join(cycles, ["bl_cyc_id", "bill_mkt_geo_id"], "left")
            .join(segment, numeric_id("curr_fan_id") == F.col("fan"), "left"))
    fails = [~F.col("in_region"), ~F.col("has_promo"), ~F.col("first_credit"), F.col("trade_in").isNull(), F.col("expired").isNotNull(),
             F.col("acct_id").isNull(), F.col("acct_nbr").isNull(), F.col("cycle").isNull(), F.col("fan").isNull()]
    reached = F.coalesce(*[F.when(failed, F.lit(i)) for i, failed in enumerate(fails)], F.lit(len(fails)))
    best = rows.groupBy("srv_accs_id").agg(F.max(reached).alias("reached"), F.max("acct_nbr").alias("acct_nbr"),
                                           F.count(F.lit(1)).alias("activity_rows"))
    outcome = F.get(F.array(*map(F.lit, [*EXCLUSIONS, INCLUDED])), F.col("reached"))
    named = F.col("reached") >= EXCLUSIONS.index("NO_BILL_CYCLE")
    return best.select("srv_accs_id", outcome.alias("outcome"), F.when(named, F.col("acct_nbr")).alias("ban"), "activity_rows")


def history_events_replay(spark: SparkSession, tables_dir: str,
                          settings: RunSettings = DEFAULT_SETTINGS.replace(run_id="run-20260916-replay")) -> DataFrame:
    """The events that a history store holds for a pending-credits run that was processed twice.

    The second pass reads the store that the first one appended to. Each
    event comes with the number of events stored for its transaction.
    """
    src = _src(spark, tables_dir)
    root = scratch_path(spark, "replayed-run")
    store = f"{root}/history"
    hist.write_history(src.contact_history, store)
    for attempt in ("first", "second"):
        candidates = audience.pending_credits_audience(src, settings, ordered=False)
        run_campaign(spark, candidates, PENDING_CREDITS, settings, hist.read_history(spark, store),
                     RunOutputs(f"{root}/{attempt}"), AcceptingTransport(), history_store=store)
    events = hist.read_history(spark, store).filter(F.col("transaction_id").startswith(f"{settings.run_id}:"))
    copies = F.count(F.lit(1)).over(Window.partitionBy("transaction_id"))
    return events.select("transaction_id", "ban_hash", "campaign_id", "channel_type", "status", "reason_code",
                         copies.alias("stored_copies"))


def promotion_end_forecast(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """In which month each account's running trade-in credits end, and by how much its bill then rises.

    The newest version of a promotion on a line counts, so one that was deleted
    hides those before it. A credit follows each month from the next one on;
    the month is null if the next credit has no date, or a placeholder.
    """
    src = _src(spark, tables_dir)
    left = F.col("bl_cyc_cnt_nbr") - F.col("adj_cnt_nbr")
    running = (F.col("bl_cyc_cnt_nbr") > 0) & (left > 0) & (F.col("crdt_start_seq_nbr") == 1) & filters.not_soft_deleted("del_ind")
    month = F.add_months(F.trunc("nxt_crdt_dt", "MM"), left - 1)
    catalog = joins.trade_in_ids(src.promo_credit_rule).select(F.col("cpc_promo_id").alias("promo_key"))
    versions = filters.promo_id_cleanse(src.promo_transaction).join(catalog, "promo_key", "left_semi").select(
        "srv_accs_id", "acct_id", "promo_key", "promo_seq_nbr", "promo_amt", "updt_dt_tm", "load_dt_tm", "trans_tstz",
        F.coalesce(running, F.lit(False)).alias("running"), F.when(F.year(month) < 9999, month).alias("last_credit_month"))
    newest = Window.partitionBy("srv_accs_id", "promo_key", "promo_seq_nbr").orderBy(
        *(F.col(c).desc_nulls_first() for c in ("updt_dt_tm", "load_dt_tm", "trans_tstz")),
        *(F.col(c).desc_nulls_last() for c in ("running", "last_credit_month", "promo_amt", "acct_id")))
    kept = versions.withColumn("place", F.row_number().over(newest)).filter("place = 1 and running")
    lines = src.subscription.filter(F.col("bill_sys_geo_id") == settings.region).select("srv_accs_id", "acct_id", "curr_fan_id")
    accounts = src.billing_account.filter(F.col("bill_sys_geo_id") == settings.region).select("acct_id", F.col("acct_nbr").alias("ban"))
    rows = joins.segment_semi_join(kept.join(lines, ["srv_accs_id", "acct_id"]), filters.segment_fans(src.org_hierarchy))
    return rows.join(accounts, "acct_id").groupBy("ban", "last_credit_month").agg(
        F.count("*").alias("promo_count"), (-_total("promo_amt")).cast("decimal(38,2)").alias("bill_increase"))


def announced_promotion_review(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every promotion that daily promotion-expiry runs announce: how often, with which amounts, and whether it still holds.

    It is withdrawn if its newest version no longer records a final
    application. Of versions that tie for newest, one that does is enough.
    """
    src = _src(spark, tables_dir)
    latest = audience.latest_completed_versions(src, settings.with_day(FIRST_DAY), LAST_DAY)
    told = joins.promo_account_join(latest, src.subscription, src.billing_account, src.bill_cycle, src.bill_statement, settings.region)
    told = joins.segment_semi_join(told, filters.segment_fans(src.org_hierarchy))
    keys, on_day = ["srv_accs_id", "promo_key", "promo_seq_nbr"], F.struct("extract_day", "promo_amt")
    told = told.groupBy(*keys).agg(
        F.max("acct_nbr").alias("ban"), F.countDistinct("extract_day").alias("announced_days"),
        F.min(on_day).alias("first"), F.max(on_day).alias("last"))
    # A missing time counts as the newest, as it does when a day's version is chosen.
    times = [c for name in ("updt_dt_tm", "load_dt_tm", "trans_tstz") for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    newest = (src.promo_transaction.groupBy("srv_accs_id", promo_key("promo_id").alias("promo_key"), "promo_seq_nbr")
              .agg(F.max(F.struct(*times, "promo_amt", "acct_id", F.coalesce(filters.final_application(), F.lit(False)).alias("holds"))).alias("newest")))
    n = newest.select(*[F.col(k).alias(f"_{k}") for k in keys], "newest.holds")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return told.join(n, same).select(
        *keys, "ban", F.col("first.extract_day").alias("first_day"), F.col("last.extract_day").alias("last_day"), "announced_days",
        F.col("first.promo_amt").alias("first_amount"), F.col("last.promo_amt").alias("last_amount"), (~F.col("holds")).alias("withdrawn"))


#: What became of an account that a run should have messaged: the first of these that one of its events says.
RECORDED = [hist.CONTACTED, hist.FAILED, hist.SUPPRESSED, hist.EXCLUDED]


def outreach_gap_report(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2026, 9, 1),
                        last_day: dt.date = dt.date(2026, 9, 15), settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Who should have been messaged on each day against what contact history records of the run on the next date.

    ``outcome`` is one of ``RECORDED``, or NO_CHANNEL for accounts without
    an email and a phone, or MISSED. ``events`` counts the account's events of that run, each once.
    """
    src = _src(spark, tables_dir)
    s = settings.with_day(first_day)
    due = None
    for campaign, rows in ((PENDING_CREDITS, audience.pending_credits_audience(src, s, ordered=False, last_day=last_day)),
                           (PROMOTION_EXPIRY, audience.promotion_expiry_audience(src, s, ordered=False, last_day=last_day))):
        reachable = F.bool_or(F.col("email").isNotNull() | F.col("phone").isNotNull())
        one = (contact_resolve(rows).groupBy("extract_day", F.lit(campaign).alias("campaign_id"), "ban")
               .agg(reachable.alias("reachable")))
        due = one if due is None else due.unionByName(one)
    due = due.withColumns({"ban_hash": ban_hash("ban", settings.hash_key), "run_day": F.date_add("extract_day", 1)})

    start, end = (F.lit(dt.datetime.combine(d + dt.timedelta(days=n), dt.time(), dt.timezone.utc).isoformat()).cast("timestamp")
                  for d, n in ((first_day, 1), (last_day, 2)))
    events = src.contact_history.filter((F.col("contact_ts") >= start) & (F.col("contact_ts") < end)
                                        & F.col("campaign_id").isin(PENDING_CREDITS, PROMOTION_EXPIRY))
    events = hist.migrate_history_keys(events, settings.hash_key, [PROMOTION_EXPIRY])
    rank = F.array_position(F.array(*map(F.lit, RECORDED)), F.col("status"))
    found = events.groupBy("campaign_id", "ban_hash", F.to_date("contact_ts").alias("run_day")).agg(
        F.countDistinct("event_id").alias("events"), F.min(F.when(rank > 0, rank)).alias("recorded"))
    silent = F.when(F.col("reachable"), F.lit("MISSED")).otherwise(F.lit("NO_CHANNEL"))
    return due.join(found, ["campaign_id", "ban_hash", "run_day"], "left").select(
        "extract_day", "campaign_id", "ban", F.coalesce(F.get(F.array(*map(F.lit, RECORDED)), F.col("recorded").cast("int") - 1), silent).alias("outcome"),
        F.coalesce("events", F.lit(0)).alias("events"))
