"""Clean the offer catalogue and join offer terms to large tables."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from promolens.functions.expressions import HOURS_PER_DAY, indicator, aliased_columns

# Channels encoded as indicator columns.
CHANNELS = ["web", "email", "mobile", "social"]
OFFER_TERMS = ["offer_type", "difficulty", "reward", "duration_h", *CHANNELS]

# Informational offers are advertisements: they have no reward and log no completion event.
IS_ADVERT = "offer_type = 'informational'"

MAX_BROADCAST_OFFERS = 100_000


def clean_offers(offers: DataFrame) -> DataFrame:
    """Convert offer durations to hours and encode each channel as a 0/1 flag."""
    channel_flags = {
        name: indicator(f"array_contains(channels, '{name}')") for name in CHANNELS
    }
    return offers.select(
        "id",
        "offer_type",
        "difficulty",
        "reward",
        *aliased_columns(duration_h=f"duration * {HOURS_PER_DAY}", **channel_flags),
    )


class Catalogue:
    """Cleaned offers and the derived bounds used in joins and attribution."""

    def __init__(self, offers: DataFrame):
        self.offers = offers

    @cached_property
    def _bounds(self) -> Row:
        valid_hours = "ceil(least(greatest(duration_h, 0D), 1e9)) + 1"
        advert_hours = f"if({IS_ADVERT}, {valid_hours}, 0)"
        return self.offers.agg(
            *aliased_columns(
                size="count(*)",
                validity_span=f"greatest(max({valid_hours}), 1)",
                advert_span=f"greatest(max({advert_hours}), 1)",
                live_adverts=f"coalesce(sum({advert_hours}), 0)",
            )
        ).first()

    @property
    def validity_span(self) -> int:
        """The maximum number of consecutive whole hours in which any one receipt can be valid."""
        return self._bounds.validity_span

    @property
    def advert_span(self) -> int:
        """The maximum number of consecutive whole hours in which an advertisement can be active."""
        return self._bounds.advert_span

    @property
    def claims_per_hour(self) -> int:
        """The maximum number of purchases attributable to offers per customer per hour.

        Logged completions share one purchase. Each active advertisement can claim one more, and a
        customer has at most one receipt of an advertisement per hour of its validity period.
        """
        return 1 + self._bounds.live_adverts

    def attach(
        self,
        df: DataFrame,
        terms: Sequence[str] = tuple(OFFER_TERMS),
        how: str = "left",
    ) -> DataFrame:
        """Join ``terms`` to ``df`` on ``offer_id``, broadcasting the catalogue if small enough."""
        offers = self.offers.selectExpr("id AS offer_id", *terms)
        if self._bounds.size <= MAX_BROADCAST_OFFERS:
            offers = broadcast(offers)
        return df.join(offers, "offer_id", how)
