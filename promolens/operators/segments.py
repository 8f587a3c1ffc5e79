"""Customer segments used to break down reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

# SQL predicates on the cleaned profile. An income of exactly 35000 and a tenure of exactly 730 days
# belong to no band.
SEGMENTS = {
    "female": "gender_f = 1",
    "male": "gender_m = 1",
    "no_details": "null_info = 1",
    "income_low": "income < 35000",
    "income_mid": "income > 35000 AND income < 70000",
    "income_high": "income >= 70000",
    "tenure_short": "days_joined <= 365",
    "tenure_mid": "days_joined > 365 AND days_joined < 730",
    "tenure_long": "days_joined > 730",
}


def explode_by_segment(
    df: DataFrame, segments: Mapping[str, str] = SEGMENTS
) -> DataFrame:
    """Explode each row into one row per matching segment, with the segment name in ``segment``."""
    segment_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in segments.items()
    )
    return df.selectExpr("*", f"explode(array({segment_exprs})) AS segment").filter(
        "segment IS NOT NULL"
    )
