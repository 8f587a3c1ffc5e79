"""Streaming job that serves each recommendation request exactly once."""

from pyspark.sql import DataFrame, SparkSession

from promolens.plans.serve import ANSWERS_SCHEMA, REJECTED_SCHEMA, Recommender
from promolens.sources.journal import Journal, SnapshotSpec
from promolens.sources.schemas import OFFER_REQUESTS
from promolens.streaming.deliveries import DeliveryStream, filter_new_rows

_SCHEMAS = {
    "requests": OFFER_REQUESTS,
    "answers": ANSWERS_SCHEMA,
    "rejected": REJECTED_SCHEMA,
}
_SNAPSHOT_SPECS = {
    "requests": SnapshotSpec(
        "pmod(request_id DIV 65536, 512)",
        ["request_id"],
        lambda df: df.select("request_id"),
    )
}


class RecommendationStream(DeliveryStream):
    """Appends responses and rejected requests to tables, skipping already processed request IDs."""

    input_schema = OFFER_REQUESTS

    def __init__(
        self, spark: SparkSession, output_folder: str, recommender: Recommender
    ):
        super().__init__(spark, output_folder)
        self._recommender = recommender
        self._journal = Journal(spark, self.tables_folder, _SCHEMAS, _SNAPSHOT_SPECS)

    def take_in(self, batch_df: DataFrame, delivery_id: str) -> None:
        if self._journal.has(delivery_id):
            return
        existing_df = self._journal.read("requests", near=batch_df)
        new_requests_df = filter_new_rows(
            batch_df, existing_df, ["request_id"], "request_id"
        )
        with self._journal.append(delivery_id) as entry:
            routed_df = entry.write(
                "routed",
                self._recommender.route(entry.write("requests", new_requests_df)),
            )
            answers_df, rejected_df = self._recommender.answer(routed_df)
            entry.write("answers", answers_df)
            entry.write("rejected", rejected_df)

    def answers(self) -> DataFrame:
        """Return all responses written so far."""
        return self._journal.read("answers")

    def rejected(self) -> DataFrame:
        """Return all rejected requests with their rejection reasons."""
        return self._journal.read("rejected")
