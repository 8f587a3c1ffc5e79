"""Validate recommendation requests and convert them to model features."""

from datetime import date

from pyspark.sql import DataFrame

from promolens.functions.expressions import parse_yyyymmdd, aliased_columns, nan_to_null
from promolens.functions.skew import prefilter, salted_left_join
from promolens.operators.features import FEATURES
from promolens.operators.profiles import GENDER_FLAGS
from promolens.settings import SCORING_DATE

_PROFILE_DETAILS = [nan_to_null("age"), nan_to_null("income"), "gender", "join_date"]
_NON_NULL_DETAIL_COUNT = " + ".join(
    f"int({detail} IS NOT NULL)" for detail in _PROFILE_DETAILS
)
_JOIN_DATE = parse_yyyymmdd("join_date")

_REJECTION_REASON = f"""
    CASE WHEN entry_type = 'customer_id' THEN if(member IS NULL, 'unknown_customer', NULL)
         WHEN NOT entry_type <=> 'new_customer' THEN 'bad_entry_type'
         WHEN details = 0 THEN NULL
         WHEN details < {len(_PROFILE_DETAILS)} THEN 'missing_detail'
         WHEN {_JOIN_DATE} IS NULL THEN 'bad_join_date'
    END
"""
_ROUTE = """
    CASE WHEN reason IS NOT NULL THEN 'rejected'
         WHEN entry_type = 'customer_id' THEN 'existing'
         WHEN details = 0 THEN 'default'
         ELSE 'new'
    END
"""


def route_requests(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate requests and assign each a ``route``, plus a ``reason`` if it is 'rejected'.

    The route is 'existing' for a known member, 'new' for a customer who provided all four profile
    details, and 'default' for one who provided none. ``members`` must have one row per ``person``,
    which is joined as the struct ``member``.
    """
    join_key_expr = "if(entry_type = 'customer_id', customer_id, NULL) AS person"
    distinct_requests = requests.distinct().selectExpr("*", join_key_expr)
    requested_members = prefilter(members, requests.selectExpr(join_key_expr))
    member_lookup = requested_members.selectExpr("person", "struct(*) AS member")
    return (
        salted_left_join(
            distinct_requests, member_lookup, "person", salt_by="request_id"
        )
        .selectExpr("*", f"{_NON_NULL_DETAIL_COUNT} AS details")
        .selectExpr("*", f"{_REJECTION_REASON} AS reason")
        .selectExpr("* EXCEPT (details, person)", f"{_ROUTE} AS route")
    )


def rejected_requests(routed_requests: DataFrame) -> DataFrame:
    """Return rejected requests with their original columns and the rejection reason."""
    return routed_requests.filter("route = 'rejected'").drop("member", "route")


def request_features(
    routed_requests: DataFrame, scoring_date: date = SCORING_DATE
) -> DataFrame:
    """Build the twelve features for each request that the models can score.

    ``routed_requests`` must come from routing against the members' features. A new customer's
    details are used as provided, and their history features are 0.
    """
    new_customer_exprs = {
        "age": "age",
        "income": "income",
        "days_joined": f"datediff(DATE '{scoring_date}', {_JOIN_DATE})",
        **GENDER_FLAGS,
    }
    feature_exprs = {
        name: f"if(route = 'existing', member.{name}, {new_customer_exprs.get(name, '0')})"
        for name in FEATURES
    }
    return routed_requests.filter("route IN ('existing', 'new')").select(
        "request_id", "route", *aliased_columns(**feature_exprs)
    )
