"""Event-by-event reference implementation of the attribution rules, used to verify the Spark plans."""

from collections import defaultdict
from dataclasses import astuple, dataclass


@dataclass
class Receipt:
    person: str
    offer: str
    sent: int
    seen: int | None = None
    completed: int | None = None
    paid: int | None = None
    amount: float | None = None


def attribute(
    offers: list[tuple], event_log: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    """Return the funnel rows and organic purchases. ``event_log`` must contain only valid rows."""
    events_by_person = defaultdict(lambda: defaultdict(list))
    for person, event_name, hour, payload, _ in event_log:
        events_by_person[person][event_name].append((hour, *payload.values()))
    funnel, organic = [], []
    for person, events in events_by_person.items():
        receipts, unattributed = _attribute_person(offers, person, events)
        funnel += map(astuple, receipts)
        organic += [(person, hour, amount) for hour, amount in unattributed]
    return funnel, organic


def _attribute_person(offers, person, events):
    validity_hours = {offer[0]: offer[4] * 24 for offer in offers}
    informational_ids = {offer[0] for offer in offers if offer[1] == "informational"}
    receipts = [
        Receipt(person, offer, hour) for hour, offer in set(events["offer received"])
    ]

    def find_latest_open_receipt(hour, offer_ids):
        open_receipts = [
            r
            for r in receipts
            if r.offer in offer_ids
            and r.offer in validity_hours
            and r.completed is None
            if r.seen is not None and r.seen <= hour <= r.sent + validity_hours[r.offer]
        ]
        return max(open_receipts, key=lambda r: (r.seen, r.sent, r.offer), default=None)

    for hour, offer in sorted(events["offer viewed"], reverse=True):
        prior_receipts = [r for r in receipts if r.offer == offer and r.sent <= hour]
        if prior_receipts:
            max(prior_receipts, key=lambda r: r.sent).seen = hour

    for hour, offer in sorted(set(events["offer completed"])):
        if open_receipt := find_latest_open_receipt(hour, {offer}):
            open_receipt.completed = hour

    unattributed = []
    purchases = [
        (hour, float(raw_amount)) for hour, raw_amount in events["transaction"]
    ]
    for hour, amount in sorted(
        purchases, key=lambda purchase: (purchase[0], -purchase[1])
    ):
        matched_receipts = [
            r for r in receipts if r.completed == hour and r.paid is None
        ]
        if not matched_receipts and (
            info_receipt := find_latest_open_receipt(hour, informational_ids)
        ):
            matched_receipts = [info_receipt]
        for receipt in matched_receipts:
            receipt.completed, receipt.paid, receipt.amount = hour, hour, amount
        if not matched_receipts:
            unattributed.append((hour, amount))
    return receipts, unattributed
