"""What the stream remembers of each account while it delivers its work.

One state per campaign and account holds what became of each of its work items:
when it led to a contact, why it was held and the deliveries tried so far. An
account's work items are decided one after the other in the task that holds its
state, so a contact counts for the next item of the same micro-batch as well as
for later ones. Contacts from elsewhere come with the work. An entry expires
when its work item was left alone for as long as the suppression window.

Each access to the state is a call to another process, so an account's entries
are read once and an entry is written once per delivery.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from billreach.operators.payloads import EMAIL, SMS
from billreach.operators.rules import SUPPRESSION_REASON_DEFAULT

DAY_MS = 24 * 60 * 60 * 1000

#: One row per work item, with the account's latest contact by other work and the payload of every channel still to be served.
READY_SCHEMA = ("campaign_id string, run_id string, ban string, ban_hash string, account_id string, fan string, work_key string, "
                "manual_run boolean, enqueued_ts timestamp, delivery int, contact_us long, contact_reason string, "
                "channels array<struct<channel_type: string, transaction_id: string, payload: string>>")
#: One row per channel served or held, or one without a channel where the account has none.
RESULT_SCHEMA = ("campaign_id string, run_id string, ban string, ban_hash string, account_id string, fan string, work_key string, "
                 "manual_run boolean, enqueued_ts timestamp, delivery int, channel_type string, transaction_id string, payload string, "
                 "suppressed boolean, reason_code string, status_code int, body string, error string")


class Delivery(NamedTuple):
    """One payload on its way to the gateway; ``number`` counts the deliveries of its message from 1."""

    payload: str
    transaction_id: str
    account_id: str
    number: int


class WorkState(NamedTuple):
    """What became of a work item: its contact, why it is held, and the last delivery tried on each channel."""

    contact_us: int | None = None
    held: str | None = None
    email: int = 0
    sms: int = 0


#: Hands one payload over and returns ``(http_status, body)``, or raises on a transport error.
Send = Callable[[Delivery], tuple[int, str]]


class AccountDelivery(StatefulProcessor):
    """Decide on each work item of an account, send what is free to go and remember accepted contacts.

    A later copy of a work item serves only channels that were not tried at
    its delivery number yet. If a batch is repeated after a failure its
    payloads are sent again with the same transaction ids, by which the
    gateway tells them apart.
    """

    def __init__(self, send: Send | None, suppressing: list[str], since_us: int, now_us: int, window_days: int):
        self.send, self.suppressing, self.window_ms = send, suppressing, window_days * DAY_MS
        self.since_us, self.now_us = since_us, now_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.works = handle.getMapState("works", "work string", "contact_us long, held string, email int, sms int", self.window_ms)

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        works = {work: WorkState(*state) for (work,), state in self.works.iterator()}
        for item in sorted(rows, key=lambda row: (row.enqueued_ts is None, row.enqueued_ts, row.work_key)):
            before = works.get(item.work_key)
            state = before or WorkState(held=self._reason_to_hold(item, works))
            if before is None and state.held is not None:
                for channel, suffix in ((EMAIL, "-email"), (SMS, "-sms")):
                    yield self._result(item, channel, item.work_key + suffix, suppressed=True, reason_code=state.held)
            elif before is None and not item.channels:
                yield self._result(item)
            for channel in item.channels if state.held is None else ():
                tried = channel["channel_type"].lower()
                if getattr(state, tried) < item.delivery:
                    answer = self._sent(item, channel)
                    accepted = (answer.get("status_code") or 999) < 300
                    state = state._replace(**{tried: item.delivery}, contact_us=self.now_us if accepted else state.contact_us)
                    yield self._result(item, **channel, **answer)
            if state != before:
                works[item.work_key] = state
                self.works.updateValue((item.work_key,), tuple(state))

    def close(self) -> None:
        pass

    def _reason_to_hold(self, item: Row, works: dict[str, WorkState]) -> str | None:
        """The reason of the latest contact in the window that other work made, or None if there is none."""
        if item.manual_run or item.campaign_id not in self.suppressing:
            return None
        others = [(state.contact_us, None) for work, state in works.items() if work != item.work_key]
        recent = [last for last in ((item.contact_us, item.contact_reason), *others) if last[0] is not None and last[0] >= self.since_us]
        return (max(recent, key=lambda last: last[0])[1] or SUPPRESSION_REASON_DEFAULT) if recent else None

    def _sent(self, item: Row, channel: dict[str, str]) -> dict[str, Any]:
        if self.send is None or item.manual_run:
            return {}
        try:
            code, body = self.send(Delivery(channel["payload"], channel["transaction_id"], item.account_id, item.delivery))
            return {"status_code": code, "body": body}
        except Exception as exc:
            return {"error": type(exc).__name__}

    def _result(self, item: Row, channel_type: str | None = None, transaction_id: str | None = None, payload: str | None = None,
                suppressed: bool = False, reason_code: str | None = None, status_code: int | None = None, body: str | None = None,
                error: str | None = None) -> Row:
        return Row(campaign_id=item.campaign_id, run_id=item.run_id, ban=item.ban, ban_hash=item.ban_hash, account_id=item.account_id,
                   fan=item.fan, work_key=item.work_key, manual_run=item.manual_run, enqueued_ts=item.enqueued_ts, delivery=item.delivery,
                   channel_type=channel_type, transaction_id=transaction_id, payload=payload, suppressed=suppressed,
                   reason_code=reason_code, status_code=status_code, body=body, error=error)
