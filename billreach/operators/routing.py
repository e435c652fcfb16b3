"""Campaign configuration, the active-campaign gate and the campaign router.

Configuration is a handful of rows (one per campaign), so it is a small
DataFrame joined by broadcast: its size is bounded by the number of
configured campaigns, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billreach.settings import DOMAIN, PENDING_CREDITS, PROMOTION_EXPIRY


#: Campaigns per domain with what they set; the autopay campaign exists but is not active.
CONFIGURED_CAMPAIGNS = {
    DOMAIN: {PENDING_CREDITS: {"active": True}, PROMOTION_EXPIRY: {"active": True}, "AUTOPAY_DISCOUNT_EXPIRY": {}},
}

REGISTERED_CAMPAIGNS = [PENDING_CREDITS, PROMOTION_EXPIRY]


def campaign_configs(spark: SparkSession, configured: dict[str, dict[str, dict]] | None = None) -> DataFrame:
    """The gate's configuration table: domain, campaign, active flag (default off) and window (default 30 days).

    Settings with other names are ignored.
    """
    rows = [(domain, campaign_id, bool(given.get("active", False)), int(given.get("suppression_window_days", 30)))
            for domain, campaigns in (configured or CONFIGURED_CAMPAIGNS).items() for campaign_id, given in campaigns.items()]
    return spark.createDataFrame(rows, "domain string, campaign_id string, active_flag boolean, suppression_window_days int")


def active_campaign_gate(work: DataFrame, configs: DataFrame) -> DataFrame:
    """Keep work whose ``(domain, campaign_id)`` is configured active; add its window."""
    active = configs.filter("active_flag").select("domain", "campaign_id", "suppression_window_days")
    return work.join(F.broadcast(active), ["domain", "campaign_id"], "inner")


def campaign_route(work: DataFrame, registered: list[str] | None = None) -> DataFrame:
    """Add ``route`` (the campaign when registered, else null) and ``unrouted``."""
    known = F.coalesce(F.col("campaign_id").isin(registered or REGISTERED_CAMPAIGNS), F.lit(False))
    return work.withColumns({"route": F.when(known, F.col("campaign_id")), "unrouted": ~known})
