"""Design matrix of the completion model: features, offer indicators and their interactions."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from promolens.functions.expressions import json_literal
from promolens.operators.attribution import RECEIPT_KEY
from promolens.operators.features import FEATURES

_INDICATOR = "offer:"


@dataclass(frozen=True)
class CompletionDesign:
    """Design matrix layout of a completion model; ``offers`` determines the column order."""

    offers: tuple[str, ...]

    @classmethod
    def of(cls, receipts: DataFrame) -> "CompletionDesign":
        """Build the design from the distinct offers in ``receipts``."""
        offer_rows = receipts.select("offer_id").distinct().collect()
        return cls(tuple(sorted(row.offer_id for row in offer_rows)))

    @classmethod
    def from_terms(cls, terms: Sequence[str]) -> "CompletionDesign":
        """Rebuild the design from the :attr:`terms` of a saved model."""
        indicators = [term for term in terms if term.startswith(_INDICATOR)]
        design = cls(tuple(term.removeprefix(_INDICATOR) for term in indicators))
        if design.terms != tuple(terms):
            raise ValueError(
                "The model was trained on other inputs than this version builds."
            )
        return design

    @property
    def terms(self) -> tuple[str, ...]:
        """The column names of the design matrix, in order."""
        indicators = [f"{_INDICATOR}{offer}" for offer in self.offers]
        interactions = [
            f"{feature}:{offer}" for offer in self.offers for feature in FEATURES
        ]
        return (*FEATURES, *indicators, *interactions)

    @property
    def offer_list(self) -> str:
        """The offer ids as a SQL array expression."""
        return json_literal(self.offers, "ARRAY<STRING>")

    def number_offers(self, df: DataFrame) -> DataFrame:
        """Add ``_offer``, the zero-based index of each row's ``offer_id``, using a hash lookup.

        The column is marked as categorical. An offer that is not in the design fails the job.
        """
        if not self.offers:
            return df.selectExpr("*", "double(NULL) AS _offer")
        indexer = StringIndexerModel.from_labels(
            list(self.offers), "offer_id", "_offer"
        )
        return indexer.transform(df)

    def nonzero_terms(self, receipts: DataFrame) -> DataFrame:
        """Return the design matrix in long format, with one row per receipt and nonzero term."""
        n_features = len(FEATURES)
        interaction_start = len(FEATURES) + len(self.offers)
        values = ", ".join(f"double({name})" for name in FEATURES)
        term_index = f"""
            CASE WHEN slot < {n_features} THEN slot
                 WHEN slot = {n_features} THEN {n_features} + offer
                 ELSE {interaction_start} + {n_features} * offer + slot - {n_features + 1}
            END
        """
        return (
            self.number_offers(receipts)
            .selectExpr("*", "int(_offer) AS offer")
            .selectExpr(
                "*", f"posexplode(array({values}, 1D, {values})) AS (slot, term_value)"
            )
            .filter("term_value != 0")
            .selectExpr(*RECEIPT_KEY, f"{term_index} AS term_index", "term_value")
            .selectExpr(
                *RECEIPT_KEY,
                "term_index",
                f"{json_literal(self.terms, 'ARRAY<STRING>')}[term_index] AS term",
                "term_value",
            )
        )

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Assemble the terms into the sparse vector ``features``. Inputs must be non-null."""
        n_features = len(FEATURES)
        interaction_start = len(FEATURES) + len(self.offers)
        n_terms = len(self.terms)

        # Build vectors in Arrow batches, because a fit recomputes them on each of its first passes.
        def build_sparse_vectors(*arrays: pa.Array) -> pa.Array:
            offer_idx, *feature_arrays = (
                array.to_numpy(zero_copy_only=False) for array in arrays
            )
            values = np.column_stack(
                [*feature_arrays, np.ones(len(offer_idx)), *feature_arrays]
            )
            if np.isnan(values).any():
                raise ValueError("A feature is null or NaN.")
            base_idx = np.r_[
                : n_features + 1, interaction_start : interaction_start + n_features
            ]
            indices = base_idx + np.outer(
                offer_idx, np.repeat([0, 1, n_features], [n_features, 1, n_features])
            )
            is_nonzero = values != 0
            offsets = np.r_[0, is_nonzero.sum(axis=1).cumsum()]
            fields = {
                "type": np.zeros(len(offer_idx), np.int8),
                "size": np.full(len(offer_idx), n_terms, np.int32),
                "indices": pa.ListArray.from_arrays(
                    offsets, indices[is_nonzero].astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(offsets, values[is_nonzero]),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        indexed_df = df if "_offer" in df.columns else self.number_offers(df)
        input_cols = map(
            expr, ["int(_offer)", *(f"double({name})" for name in FEATURES)]
        )
        vector_col = arrow_udf(build_sparse_vectors, VectorUDT())(*input_cols)
        # Tree models treat the indicators as categorical only if the metadata marks them as such.
        indicators = [{"idx": index} for index in range(n_features, interaction_start)]
        metadata = {"ml_attr": {"num_attrs": n_terms, "attrs": {"binary": indicators}}}
        return indexed_df.select(
            *df.columns, vector_col.alias("features", metadata=metadata)
        )
