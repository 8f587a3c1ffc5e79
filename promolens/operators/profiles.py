"""Clean customer profiles and upsert changes into the stored table."""

from datetime import date

from pyspark.sql import DataFrame

from promolens.functions.expressions import (
    parse_yyyymmdd,
    indicator,
    aliased_columns,
    nan_to_null,
)

# Sentinel age that the app stores for members who provided no details.
UNKNOWN_AGE = 118

GENDER_FLAGS = {
    f"gender_{code.lower()}": indicator(f"gender = '{code}'")
    for code in ("F", "M", "O")
}
PROFILE_ATTRIBUTES = ["age", "income", "null_info", "days_joined", *GENDER_FLAGS]
PROFILE_DETAILS = ["age", "gender", "income", "became_member_on"]

_JOIN_DATE = parse_yyyymmdd("became_member_on")


def get_latest_join_date(profiles: DataFrame) -> date | None:
    """Return the latest join date, the tenure reference date used by :func:`clean_profiles`."""
    return profiles.selectExpr(f"max({_JOIN_DATE})").first()[0]


def clean_profiles(profiles: DataFrame, unknown_age: int = UNKNOWN_AGE) -> DataFrame:
    """Flag members without details, mean-impute age and income, and add tenure and gender flags."""
    known_age = f"nullif(age, {unknown_age})"
    known_income = nan_to_null("income")
    global_stats = profiles.selectExpr(
        f"""struct(avg({known_age}) AS age, avg({known_income}) AS income,
                   max({_JOIN_DATE}) AS latest_join)"""
    )
    return profiles.withColumn("overall", global_stats.scalar()).select(
        "id",
        *aliased_columns(
            age=f"coalesce(double({known_age}), overall.age)",
            income=f"coalesce({known_income}, overall.income)",
            null_info=indicator(f"age = {unknown_age}"),
            days_joined=f"datediff(overall.latest_join, {_JOIN_DATE})",
            **GENDER_FLAGS,
        ),
    )


def merge_profiles(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert full-row changes, using the change with the highest ``line_id`` for each id.

    ``change_type`` marks each profile as 'inserted', 'updated' or 'unchanged'.
    """
    details_struct = f"struct({', '.join(PROFILE_DETAILS)})"
    latest_changes = changes.groupBy("id").agg(
        *aliased_columns(new=f"max_by({details_struct}, line_id)")
    )
    change_type = """
        CASE WHEN old IS NULL THEN 'inserted'
             WHEN new IS NULL OR new <=> old THEN 'unchanged'
             ELSE 'updated'
        END
    """
    return (
        existing.selectExpr("id", f"{details_struct} AS old")
        .join(latest_changes, "id", "full")
        .selectExpr(
            "id", "coalesce(new, old) AS current", f"{change_type} AS change_type"
        )
        .select("id", "current.*", "change_type")
    )
