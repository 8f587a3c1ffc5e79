"""Explicit schemas for the inputs and for every table that is saved and read back.

Schemas are never inferred: inference costs a pass over the data, and one anomalous batch could
change a column's type.
"""

# Durations in days arrive as ``7.0``; the JSON reader would drop them if declared as integers.
OFFERS = """
    id STRING, offer_type STRING, difficulty BIGINT, reward BIGINT, duration DOUBLE,
    channels ARRAY<STRING>
"""
PROFILES = (
    "id STRING, age BIGINT, gender STRING, income DOUBLE, became_member_on BIGINT"
)
OFFER_EVENTS = """
    person STRING, event STRING, time BIGINT, value MAP<STRING, STRING>, load_day BIGINT
"""
OFFER_REQUESTS = """
    request_id BIGINT, entry_type STRING, customer_id STRING, age DOUBLE, income DOUBLE,
    gender STRING, join_date BIGINT
"""
RAW_LINES = "line_id BIGINT, line STRING"

INPUTS = {
    "offers": OFFERS,
    "profiles": PROFILES,
    "offer_events": OFFER_EVENTS,
    "offer_requests": OFFER_REQUESTS,
    "event_lines": RAW_LINES,
    "profile_lines": RAW_LINES,
}

_OFFER_TERMS = """
    offer_type STRING, difficulty BIGINT, reward BIGINT, duration_h DOUBLE,
    web INT, email INT, mobile INT, social INT
"""
_PROFILE_ATTRIBUTES = """
    age DOUBLE, income DOUBLE, null_info INT, days_joined INT,
    gender_f INT, gender_m INT, gender_o INT
"""

CLEAN_OFFERS = f"id STRING, {_OFFER_TERMS}"
CLEAN_PROFILES = f"id STRING, {_PROFILE_ATTRIBUTES}"
ORGANIC_PURCHASES = "person STRING, time_trans BIGINT, amount DOUBLE"
RECEIPT_FEATURES = f"""
    person STRING, offer_id STRING, time_rec BIGINT, {_OFFER_TERMS},
    time_view BIGINT, time_comp BIGINT, time_trans BIGINT, amount DOUBLE, {_PROFILE_ATTRIBUTES},
    freq_purch_prior DOUBLE, avg_purch_amt_prior DOUBLE, num_rec_prior BIGINT,
    percent_view_prior DOUBLE, percent_comp_prior DOUBLE,
    num_purch_prior BIGINT, num_view_prior BIGINT, num_comp_prior BIGINT, success INT
"""
MEMBERS = f"""
    person STRING, {_PROFILE_ATTRIBUTES},
    received BIGINT, viewed BIGINT, completed BIGINT, purchases BIGINT, amount DOUBLE
"""
OFFER_LIFT = """
    offer_id STRING, receipts BIGINT, exposed BIGINT, successes BIGINT, prob_comp DOUBLE,
    net_amt DOUBLE, prior_amt DOUBLE, expected_uplift DOUBLE, lift_rank INT
"""

PREPARED_TABLES = {
    "clean_offers": CLEAN_OFFERS,
    "clean_profiles": CLEAN_PROFILES,
    "receipt_features": RECEIPT_FEATURES,
    "organic_purchases": ORGANIC_PURCHASES,
}
