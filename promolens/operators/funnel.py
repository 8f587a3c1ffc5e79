"""Attribution tables derived from the customer timeline."""

from pyspark.sql import DataFrame

from promolens.operators.attribution import RECEIPT_KEY
from promolens.operators.catalogue import OFFER_TERMS, Catalogue

OUTCOME_COLUMNS = ["time_view", "time_comp", "time_trans", "amount"]


def offer_funnel(timeline: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return one row per receipt with its offer terms, view, completion and purchase."""
    return with_offer_terms(timeline.filter("is_receipt"), catalogue)


def with_offer_terms(receipts: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Join offer terms to receipts and their outcomes, and select the funnel columns."""
    return catalogue.attach(receipts).selectExpr(
        *RECEIPT_KEY,
        *OFFER_TERMS,
        "time_view",
        "time_rec + duration_h AS effect_timeout",
        "time_comp",
        "time_trans",
        "amount",
    )


def completion_purchases(timeline: DataFrame) -> DataFrame:
    """Return each credited completion with the largest purchase in the same hour.

    Multiple completions may share a purchase.
    """
    return timeline.filter("logged").select(
        *RECEIPT_KEY, "time_comp", "time_trans", "amount", "offers_served"
    )


def get_advert_conversions(timeline: DataFrame) -> DataFrame:
    """Return viewed advertisements followed by a purchase not attributed to any other offer."""
    return timeline.filter("NOT logged AND time_trans IS NOT NULL").select(
        *RECEIPT_KEY, "time_view", "time_trans", "amount"
    )
