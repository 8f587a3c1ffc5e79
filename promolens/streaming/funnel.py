"""Streaming updates to the offer funnel, handling late and out-of-order events."""

from pyspark.sql import DataFrame, SparkSession

from promolens.operators.catalogue import Catalogue
from promolens.operators.events import parse_payloads
from promolens.plans.refresh import FunnelStore
from promolens.sources.schemas import OFFER_EVENTS
from promolens.streaming.deliveries import DeliveryStream


class FunnelStream(DeliveryStream):
    """Merges each micro-batch into ``store``, updating earlier outcomes where needed."""

    input_schema = OFFER_EVENTS

    def __init__(self, spark: SparkSession, output_folder: str, catalogue: Catalogue):
        super().__init__(spark, output_folder)
        self.store = FunnelStore(spark, self.tables_folder, catalogue)

    def take_in(self, batch_df: DataFrame, delivery_id: str) -> None:
        self.store.merge(parse_payloads(batch_df), delivery_id)
