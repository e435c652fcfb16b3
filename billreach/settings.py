"""Run parameters shared by every job.

Every value that the campaign SQL and rules hard-code (extract day, billing
region, clock, run id, hashing key, template ids) is a field here, so one
object describes one scheduled run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

PENDING_CREDITS = "PENDING_CREDITS"
PROMOTION_EXPIRY = "PROMOTION_EXPIRY"
DOMAIN = "BILLING_CHANGE"


@dataclass(frozen=True)
class Templates:
    """Gateway template parameters; neutral defaults, overridable per run."""

    source: str = "OUTREACH"
    pending_template: str = "PENDING_CREDIT"
    pending_subject: str = "Your promotional credit update"
    default_platform: str = "DEFAULT"
    mechid: str = ""
    promo_template: str = "PROMO_EXPIRY"
    promo_sms_template: str = "PROMO_EXPIRY_SMS"
    promo_scenario: str = "PromotionExpiry"
    promo_subject: str = "Your promotion is expiring"
    sys_id: str = "OUTREACH"
    from_name: str = "Proactive Outreach"
    from_address: str = "outreach@example.com"


@dataclass(frozen=True)
class RunSettings:
    """Parameters of one run of the nightly extract and its campaigns.

    ``as_of`` is the single UTC clock of the run: suppression windows,
    posting months and history times all read it, so reruns are repeatable.
    ``hash_key`` is the key of the account pseudonym in contact history, and
    ``seal_key`` that of message bodies, 32 bytes as URL-safe base64. Neither
    has a default, so no run uses a key that anybody knows by oversight.
    """

    extract_day: dt.date = dt.date(2026, 9, 15)
    region: int = 2
    as_of: dt.datetime = dt.datetime(2026, 9, 16, 8, 0, 0, tzinfo=dt.timezone.utc)
    run_id: str = "run-20260916-0001"
    hash_key: str = field(kw_only=True, repr=False)
    seal_key: str = field(kw_only=True, repr=False)
    suppression_window_days: int = 30
    domain: str = DOMAIN
    templates: Templates = field(default_factory=Templates)
    dedupe_dimensions: bool = False

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.astimezone(dt.timezone.utc).date()

    @property
    def as_of_iso(self) -> str:
        return self.as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def with_day(self, day: dt.date) -> "RunSettings":
        return replace(self, extract_day=day)

    def replace(self, **kwargs) -> "RunSettings":
        return replace(self, **kwargs)


#: Settings for development and tests, with keys that are no secret.
DEFAULT_SETTINGS = RunSettings(hash_key="test-secret", seal_key="MDEyMzQ1Njc4OWFiY2RlZjAxMjM0NTY3ODlhYmNkZWY=")
