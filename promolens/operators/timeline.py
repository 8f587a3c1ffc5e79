"""Attribute purchases to offer receipts and build a combined timeline per customer.

The timeline has one row per receipt and one row per hour in which the customer made a purchase. Row
count is thus bounded by the time range and the catalogue, even for millions of purchases. It is
built with a single shuffle by customer, which downstream windows and joins on ``person`` reuse.
Only events for hot keys are pre-aggregated; all other events are shuffled exactly once.

Columns:

- All rows: ``person``, ``hour`` and ``is_receipt``; ``purchases`` and ``offers_served`` count
  the customer's purchases and attributed completions in that hour.
- Receipt rows: ``offer_id``, ``time_rec``, the outcome (``time_view``, ``time_comp``,
  ``time_trans``, ``amount``), and whether the completion was ``logged`` or only inferred.
- Purchase-hour rows: ``completion_spend``, ``advert_spend`` and ``organic_spend``; the number of
  ``organic_purchases``, and their largest amounts as ``organic_amounts``.
"""

from pyspark.sql import DataFrame

from promolens.functions.expressions import indicator, aliased_columns
from promolens.functions.frames import union_all
from promolens.functions.skew import KeyLoad, repeat_rows
from promolens.operators.attribution import RECEIPT_KEY, attribute_receipts
from promolens.operators.catalogue import Catalogue

_AMOUNT_DESC_WINDOW = "PARTITION BY person, time ORDER BY amount DESC"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_FULL_HOUR_WINDOW = f"OVER ({_AMOUNT_DESC_WINDOW} {_UNBOUNDED_FRAME})"
_NORMALISED_AMOUNT = "if(amount = 0, 0D, amount)"
_MAX_ARRAY_LENGTH = 2**31 - 1

# For each hour, assign unattributed purchases to active, unmatched advertisements in the order of
# ``adverts``. Each claim references its advertisement by index in that array.
_MATCH_ADVERTS = """
    aggregate(
        reverse(hours),
        CAST(array() AS ARRAY<STRUCT<advert: INT, hour: BIGINT, amount: DOUBLE>>),
        (claims, h) -> concat(claims, transform(
            slice(
                array_except(
                    array_compact(transform(adverts, (a, i) ->
                        if(a.hour <= h.hour AND h.hour <= a.open_until, i, NULL))),
                    claims.advert),
                1, size(h.largest) - h.attached),
            (winner, i) -> named_struct(
                'advert', winner, 'hour', h.hour, 'amount', h.largest[h.attached + i]))))
"""


def _count_purchase_copies(events: DataFrame) -> DataFrame:
    purchases = events.filter("kind = 'purchase'")
    return purchases.groupBy("person", "time", "amount").agg(
        *aliased_columns(copies="count(*)")
    )


def _get_attributable_purchases(events: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return distinct attributable purchases, with the number of eligible copies as ``claimable``.

    Each hour's purchases are attributed largest first, up to a limit set by the catalogue. Spark
    pushes the rank filter below the shuffle, so no single task sorts an entire skewed hour.
    """
    limit = catalogue.claims_per_hour
    preceding_copies = (
        f"sum(copies) OVER ({_AMOUNT_DESC_WINDOW} ROWS UNBOUNDED PRECEDING) - copies"
    )
    claimable_copies = (
        f"int(least(copies, greatest({limit} - ({preceding_copies}), 0)))"
    )
    return (
        _count_purchase_copies(events)
        .selectExpr("*", f"row_number() OVER ({_AMOUNT_DESC_WINDOW}) AS place")
        .filter(f"place <= {limit}")
        .selectExpr(
            "person", "time", "amount", "place", f"{claimable_copies} AS claimable"
        )
        .filter("claimable > 0")
    )


def _aggregate_hot_key_hours(events: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Collect attributable amounts per customer and hour, ``largest`` first, and sum the rest."""
    hourly_totals = (
        _count_purchase_copies(events)
        .groupBy("person", "time")
        .agg(*aliased_columns(purchases="sum(copies)", spend="sum(amount * copies)"))
    )
    return (
        _get_attributable_purchases(events, catalogue)
        .selectExpr(
            "*",
            f"flatten(collect_list(array_repeat(amount, claimable)) {_FULL_HOUR_WINDOW}) AS largest",
            f"sum(amount * claimable) {_FULL_HOUR_WINDOW} AS claimable_spend",
        )
        .filter("place = 1")
        .join(hourly_totals.hint("merge"), ["person", "time"])
        .selectExpr(
            "person",
            "time AS hour",
            "purchases",
            "largest",
            "if(purchases > size(largest), spend - claimable_spend, 0D) AS rest_spend",
        )
    )


def _aggregate_purchase_hours(
    events: DataFrame, catalogue: Catalogue, load: KeyLoad
) -> DataFrame:
    """Aggregate purchases by hour, partitioned by customer; only hot keys' arrays are truncated."""
    regular_purchases, hot_key_purchases = load.split(
        events.filter("kind = 'purchase'")
    )
    hourly = (
        load.gather(regular_purchases.select("person", "time", "amount"))
        .selectExpr(
            "person",
            "time AS hour",
            f"count(*) {_FULL_HOUR_WINDOW} AS purchases",
            f"collect_list({_NORMALISED_AMOUNT}) {_FULL_HOUR_WINDOW} AS largest",
            "0D AS rest_spend",
            f"row_number() OVER ({_AMOUNT_DESC_WINDOW}) AS place",
        )
        .filter("place = 1")
        .drop("place")
    )
    return hourly.unionByName(
        load.gather(_aggregate_hot_key_hours(hot_key_purchases, catalogue))
    )


def _partition_offer_events(events: DataFrame, load: KeyLoad) -> DataFrame:
    """Partition offer events by customer, deduplicating events for hot keys first."""
    offer_events = events.filter("kind != 'purchase'").select(
        "kind", "person", "offer_id", "time"
    )
    regular_events, hot_key_events = load.split(offer_events)
    return load.gather(regular_events.unionByName(hot_key_events.distinct()))


def _attribute_purchases_to_completions(df: DataFrame) -> DataFrame:
    """Attribute each hour's largest purchase to its completions, and flag rows left to match.

    ``attached`` is 1 if a purchase in that hour was attributed to completions. ``contested`` flags
    active advertisements, and hours with an unattributed purchase while an advertisement is active.
    """
    customer_window = "PARTITION BY person ORDER BY hour"
    hour_window = f"OVER ({customer_window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
    attached_flag = indicator("offers_served > 0 AND purchases > 0")
    return df.selectExpr(
        "* EXCEPT (purchases)",
        "offer_id IS NOT NULL AS is_receipt",
        f"count(time_comp) {hour_window} AS offers_served",
        f"coalesce(max(purchases) {hour_window}, 0) AS purchases",
        f"max(largest[0]) {hour_window} AS top_amount",
        f"max(open_until) OVER ({customer_window}) AS any_open_until",
    ).selectExpr(
        "*",
        f"{attached_flag} AS attached",
        f"""if(is_receipt, hour <= open_until, hour <= any_open_until AND purchases > {attached_flag})
            AS contested""",
    )


def _match_adverts(df: DataFrame, span_hours: int) -> DataFrame:
    """Match viewed advertisements to purchases, and add the matches to both rows as ``claims``.

    The most recently viewed advertisement has priority, but durations differ, so matching must run
    in time order. An advertisement's outcome depends only on events while it is active, because
    those viewed earlier never take precedence. Time is therefore split into buckets as long as the
    longest validity period, and each pair of adjacent buckets is processed independently. This is
    exact for advertisements in the first bucket and purchases in the second, and array sizes are
    bounded by the catalogue regardless of the length or volume of a customer's history.
    """
    time_bucket = f"floor(hour / {span_hours})"
    window_spec = (
        "PARTITION BY person, replay ORDER BY hour DESC, time_rec DESC, offer_id DESC"
    )
    full_window = f"OVER ({window_spec} {_UNBOUNDED_FRAME})"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    candidate_advert = "if(contested AND is_receipt, struct(hour, open_until), NULL)"
    candidate_hour = (
        "if(contested AND NOT is_receipt, struct(hour, attached, largest), NULL)"
    )
    claim_matches_row = "if(is_receipt, claim.advert = position, claim.hour = hour)"
    return (
        df.selectExpr(
            "*",
            f"explode_outer(if(contested, array({time_bucket} - 1, {time_bucket}), NULL)) AS replay",
        )
        .selectExpr(
            "*",
            f"collect_list({candidate_advert}) {full_window} AS adverts",
            f"collect_list({candidate_hour}) {full_window} AS hours",
            f"count(offer_id) {running_window} - 1 AS position",
            f"contested AND row_number() {running_window} = 1 AS leads",
        )
        .selectExpr(
            "*",
            f"first(if(leads, {_MATCH_ADVERTS}, NULL)) {running_window} AS all_claims",
        )
        .filter(
            f"replay IS NULL OR replay = {time_bucket} - {indicator('NOT is_receipt')}"
        )
        .selectExpr("*", f"filter(all_claims, claim -> {claim_matches_row}) AS claims")
    )


def build_timeline(
    events: DataFrame, catalogue: Catalogue, load: KeyLoad | None = None
) -> DataFrame:
    """Attribute valid events and return the timeline described in the module docstring.

    ``load`` is the key distribution of ``events`` by ``person``; passing it avoids a scan.
    """
    load = load or KeyLoad.of(events, "person")
    receipts = attribute_receipts(
        _partition_offer_events(events, load), catalogue, gathered=True
    ).selectExpr("*", "coalesce(time_comp, time_view, time_rec) AS hour")
    timeline = _attribute_purchases_to_completions(
        union_all([receipts, _aggregate_purchase_hours(events, catalogue, load)])
    )
    has_completion_purchase = "time_comp IS NOT NULL AND attached = 1"
    advert_claim = "if(is_receipt, get(claims, 0), NULL)"
    num_claims = "if(is_receipt, NULL, coalesce(array_size(claims), 0))"
    return (
        _match_adverts(timeline, catalogue.advert_span)
        .selectExpr(
            "is_receipt",
            *RECEIPT_KEY,
            "time_view",
            "time_comp IS NOT NULL AS logged",
            f"coalesce(time_comp, {advert_claim}.hour) AS time_comp",
            f"if({has_completion_purchase}, hour, {advert_claim}.hour) AS time_trans",
            f"if({has_completion_purchase}, top_amount, {advert_claim}.amount) AS amount",
            "hour",
            "purchases",
            "offers_served",
            "rest_spend",
            "if(attached = 1, largest[0], 0D) AS completion_spend",
            f"slice(largest, attached + 1, {num_claims}) AS advert_amounts",
            f"slice(largest, attached + {num_claims} + 1, array_size(largest)) AS organic_amounts",
            f"purchases - attached - {num_claims} AS organic_purchases",
        )
        .selectExpr(
            "* EXCEPT (rest_spend, advert_amounts)",
            "aggregate(advert_amounts, 0D, (total, x) -> total + x) AS advert_spend",
            "aggregate(organic_amounts, rest_spend, (total, x) -> total + x) AS organic_spend",
        )
    )


def organic_purchases(
    timeline: DataFrame,
    events: DataFrame,
    catalogue: Catalogue,
    load: KeyLoad | None = None,
) -> DataFrame:
    """Return one row per purchase not attributed to an offer, including identical purchases.

    The timeline holds purchases that were attributable but left unmatched. For hot keys, purchases
    ranked beyond the hourly limit are always organic, so they bypass the shuffle by customer.
    ``events`` and ``load`` must be the same ones used to build the timeline.
    """
    _, hot_key_events = (load or KeyLoad.of(events, "person")).split(events)
    unmatched_purchases = timeline.selectExpr(
        "person", "hour AS time_trans", "explode_outer(organic_amounts) AS amount"
    ).filter("amount IS NOT NULL")
    overflow_counts = (
        _count_purchase_copies(hot_key_events)
        .join(
            _get_attributable_purchases(hot_key_events, catalogue),
            ["person", "time", "amount"],
            "left",
        )
        .selectExpr(
            "person",
            "time AS time_trans",
            "amount",
            "copies - coalesce(claimable, 0) AS copies",
        )
    )
    return unmatched_purchases.unionByName(
        repeat_rows(overflow_counts, "copies").drop("copies", "copy")
    )


def select_attribution_events(
    events: DataFrame, catalogue: Catalogue, load: KeyLoad | None = None
) -> DataFrame:
    """Select the events that can affect a receipt's outcome, regardless of late-arriving data.

    These are the distinct offer events and each hour's attributable purchases. Both are clustered
    by customer, so the customer id compresses well in files and downstream shuffles.
    """
    load = load or KeyLoad.of(events, "person")
    claimable_amounts = (
        f"slice(largest, 1, {min(catalogue.claims_per_hour, _MAX_ARRAY_LENGTH)})"
    )
    purchases = _aggregate_purchase_hours(events, catalogue, load).selectExpr(
        "'purchase' AS kind",
        "person",
        "hour AS time",
        f"explode({claimable_amounts}) AS amount",
    )
    offer_events = _partition_offer_events(events, load).distinct()
    return union_all(
        [offer_events.sortWithinPartitions("person", "kind", "offer_id"), purchases]
    )
