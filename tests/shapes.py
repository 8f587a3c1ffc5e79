"""Expected output schema of each built-in query. An asterisk marks a key column."""

from pyspark.sql import DataFrame, Row

EXPECTED_SCHEMAS = {
    "clean_offers": """
        *id string, offer_type string, difficulty bigint, reward bigint, duration_h double,
        web int, email int, mobile int, social int""",
    "clean_profiles": """
        *id string, age double, income double, null_info int, days_joined int, gender_f int,
        gender_m int, gender_o int""",
    "receipt_features": """
        *person string, *offer_id string, *time_rec bigint, offer_type string,
        difficulty bigint, reward bigint, duration_h double, web int, email int, mobile int,
        social int, time_view bigint, time_comp bigint, time_trans bigint, amount double,
        age double, income double, null_info int, days_joined int, gender_f int, gender_m int,
        gender_o int, freq_purch_prior double, avg_purch_amt_prior double, num_rec_prior bigint,
        percent_view_prior double, percent_comp_prior double, num_purch_prior bigint,
        num_view_prior bigint, num_comp_prior bigint, success int""",
    "organic_purchases": "person string, time_trans bigint, amount double",
    "parse_event_payloads": """
        person string, event string, time bigint, load_day bigint, offer_id string,
        amount double""",
    "split_event_log": """
        kind string, person string, offer_id string, time bigint, amount double, copies bigint""",
    "events_with_offer_terms": """
        person string, event string, time bigint, offer_id string, amount double,
        offer_type string, difficulty bigint, reward bigint, duration_h double, web int,
        email int, mobile int, social int, side string""",
    "ingest_event_lines": """
        *line_id bigint, status string, person string, event string, time bigint,
        offer_id string, amount double""",
    "ingest_profile_lines": """
        *line_id bigint, status string, id string, age bigint, gender string, income double,
        became_member_on bigint""",
    "upsert_profiles": """
        *id string, age bigint, gender string, income double, became_member_on bigint,
        change_type string""",
    "preview_rows": "table_name string, row_json string",
    "profile_input_tables": """
        *table_name string, *column_name string, data_type string, n_rows bigint, n_cols int,
        n_null bigint""",
    "category_counts": "*field string, *category string, n bigint, share double",
    "input_ranges": """
        first_joined bigint, last_joined bigint, first_hour bigint, last_hour bigint,
        max_channels int, max_informational_reward bigint""",
    "demographic_histograms": """
        *variable string, *gender string, *bin int, lo double, hi double, n bigint""",
    "control_group_size": """
        recipients bigint, buyers bigint, members bigint, buyers_never_offered bigint,
        members_never_offered bigint""",
    "offer_event_counts": "*offer_id string, *event string, offer_type string, n bigint",
    "customer_timelines": """
        *person string, *seq bigint, time bigint, event string, offer_id string,
        offer_type string, amount double""",
    "approx_offer_reach": """
        *scope string, *span string, *kind string, n_events bigint, customers bigint""",
    "attribute_views": """
        *person string, *offer_id string, *time_rec bigint, time_view bigint, view_gap bigint""",
    "nearest_receipt_gap": """
        *person string, *offer_id string, *time_view bigint, time_rec bigint, view_gap bigint,
        first_view boolean""",
    "attribute_completions": """
        *person string, *offer_id string, *time_comp bigint, time_rec bigint, time_view bigint""",
    "completion_purchases": """
        *person string, *offer_id string, *time_rec bigint, time_comp bigint, time_trans bigint,
        amount double, offers_served bigint""",
    "attribute_informational": """
        *person string, *offer_id string, *time_rec bigint, time_view bigint, time_trans bigint,
        amount double""",
    "offer_funnel": """
        *person string, *offer_id string, *time_rec bigint, offer_type string,
        difficulty bigint, reward bigint, duration_h double, web int, email int, mobile int,
        social int, time_view bigint, effect_timeout double, time_comp bigint,
        time_trans bigint, amount double""",
    "refresh_funnel": """
        *person string, *offer_id string, *time_rec bigint, time_view bigint, time_comp bigint,
        time_trans bigint, amount double, change_type string""",
    "funnel_invariants": "*rule_name string, expected bigint, actual bigint, ok boolean",
    "funnel_violations": """
        *problem string, *person string, *offer_id string, *time bigint, n bigint""",
    "funnel_counts": """
        receipts bigint, views bigint, completions bigint, purchases bigint,
        ambiguous_views bigint, attributed_views bigint, credited_completions bigint,
        unattached_purchases bigint, informational_conversions bigint,
        receipts_with_purchase bigint, organic bigint""",
    "duplicate_event_keys": """
        *kind string, n_rows bigint, n_keys bigint, repeated_keys bigint, extra_rows bigint,
        max_rows bigint""",
    "payload_key_usage": "*event string, *payload_key string, n_entries bigint, n_filled bigint",
    "offer_lift": """
        *offer_id string, receipts bigint, exposed bigint, successes bigint, prob_comp double,
        net_amt double, prior_amt double, expected_uplift double, lift_rank int""",
    "offer_lift_deltas": """
        *offer_id string, view_rate double, comp_rate double, prior_buy_rate double,
        prior_freq double, new_freq double, lift_comp double, incre_amt double,
        incre_freq double""",
    "lift_by_segment": """
        *segment string, *offer_id string, receipts bigint, exposed bigint, successes bigint,
        prob_comp double, net_amt double, prior_amt double, expected_uplift double,
        lift_rank int""",
    "lift_by_send_week": """
        *send_week bigint, *offer_id string, receipts bigint, exposed bigint, successes bigint,
        prob_comp double, net_amt double, prior_amt double, expected_uplift double,
        lift_rank int, still_open bigint""",
    "lift_standard_errors": """
        *offer_id string, expected_uplift double, completers bigint, std_error double,
        lower_bound double, upper_bound double""",
    "matched_view_effects": """
        *offer_id string, viewers bigint, non_viewers bigint, matched_viewers bigint,
        viewer_spend double, matched_spend double, effect double, std_error double,
        lower_bound double, upper_bound double, naive_effect double, propensity_gap double,
        naive_propensity_gap double""",
    "success_by_offer": """
        *offer_id string, offer_type string, label string, receipts bigint, successes bigint,
        failures bigint, success_rate double, success_rank int""",
    "revenue_by_offer": """
        *offer_id string, offer_type string, difficulty bigint, reward bigint,
        mean_amount double, mean_prior_amount double, net_amount double, amount_rank int""",
    "channel_response": """
        *channel string, *uses_channel int, *offer_type string, n_offers bigint,
        receipts bigint, exposed bigint, successes bigint, view_rate double, success_rate double""",
    "segment_response": """
        *segment string, *offer_type string, receipts bigint, customers bigint,
        successes bigint, success_rate double, mean_spend double, mean_above_minimum double""",
    "response_delays": """
        *offer_id string, *stage string, n bigint, mean_hours double, median_hours double,
        p90_hours double, max_hours bigint""",
    "revenue_reconciliation": """
        *campaign_day bigint, purchases bigint, revenue double, completion_revenue double,
        informational_revenue double, organic_revenue double, double_counted double""",
    "wasted_rewards": """
        *offer_id string, reward bigint, completions bigint, credited bigint, uncredited bigint,
        customers_uncredited bigint, rewards_paid bigint, rewards_wasted bigint,
        wasted_share double""",
    "treatment_balance": """
        *variable string, *offer_id string, n bigint, offer_mean double, rest_mean double,
        std_diff double""",
    "offer_overlap": """
        *offer_id string, *others_held int, receipts bigint, view_rate double,
        success_rate double""",
    "covariate_density_by_offer": """
        *variable string, *offer_id string, *point int, x double, density double""",
    "spend_density_by_segment": """
        *segment string, *offer_id string, *point int, x double, density double""",
    "approx_spend_cutoffs": "*scope string, *pct int, n bigint, cutoff double",
    "completion_design_matrix": """
        *person string, *offer_id string, *time_rec bigint, *term_index int, term string,
        term_value double""",
    "offer_spend_rows": """
        *person string, *offer_id string, *time_rec bigint, amount double, cutoff double,
        age double, income double, null_info int, days_joined int, gender_f int, gender_m int,
        gender_o int, freq_purch_prior double, avg_purch_amt_prior double, num_rec_prior bigint,
        percent_view_prior double, percent_comp_prior double""",
    "baseline_spend_rows": """
        *person string, purchases bigint, amount double, cutoff double, age double,
        income double, null_info int, days_joined int, gender_f int, gender_m int, gender_o int""",
    "holdout_split": """
        *person string, *offer_id string, *time_rec bigint, success int, split string""",
    "classification_metrics": """
        *scope string, tp bigint, fp bigint, fn bigint, tn bigint, precision double,
        recall double, f1 double, auc_label double, auc_score double""",
    "regression_metrics": "*scope string, n bigint, mse double, r2 double",
    "fit_logistic_completion": "*term string, coefficient double",
    "fit_forest_completion": """
        *person string, *offer_id string, *time_rec bigint, success int, split string,
        probability double, predicted int""",
    "compare_completion_models": """
        *model string, *split string, n_rows bigint, n_successes bigint, tp bigint, fp bigint,
        fn bigint, tn bigint, precision double, recall double, f1 double, auc_label double,
        auc_score double""",
    "tune_completion_model": """
        *setting string, *fold int, n_valid bigint, valid_successes bigint, valid_f1 double,
        valid_precision double, valid_recall double, valid_auc_score double, train_f1 double,
        train_precision double, train_recall double, train_auc_score double, is_best boolean""",
    "fit_linear_spend": """
        *person string, *offer_id string, *time_rec bigint, amount double, linear_fit double,
        ridge_fit double""",
    "fit_skewed_spend": """
        *person string, *offer_id string, *time_rec bigint, amount double, gamma_fit double,
        tweedie_fit double""",
    "fit_forest_spend": """
        *person string, *offer_id string, *time_rec bigint, amount double, split string,
        predicted double""",
    "spend_mixture_by_offer": """
        *offer_id string, *component int, n bigint, weight double, mean_amount double,
        deviation double, log_likelihood double""",
    "compare_spend_models": """
        *scope string, *model string, n_rows bigint, n_train bigint, n_test bigint,
        train_mse double, test_mse double, train_r2 double, test_r2 double""",
    "tune_spend_models": """
        *scope string, *setting string, *fold int, loss string, n_rows bigint, n_valid bigint,
        valid_mse double, valid_r2 double, train_mse double, train_r2 double, is_best boolean""",
    "train_completion_model": """
        *person string, *offer_id string, *time_rec bigint, success int, split string,
        probability double, predicted int""",
    "train_offer_spend_models": """
        *person string, *offer_id string, *time_rec bigint, amount double, split string,
        predicted double""",
    "train_baseline_spend_model": "*person string, amount double, split string, predicted double",
    "train_and_evaluate": """
        *role string, *scope string, *split string, *metric string, value double""",
    "completion_calibration": """
        *scope string, *band int, n bigint, predicted_rate double, observed_rate double,
        z_score double""",
    "feature_importances": "*role string, *scope string, *feature string, importance double",
    "reload_saved_models": """
        *role string, *scope string, n_inputs int, n_scored bigint, n_changed bigint""",
    "customer_history": """
        *person string, received bigint, viewed bigint, completed bigint, purchases bigint,
        amount double""",
    "customer_features": """
        *person string, age double, income double, null_info int, days_joined int, gender_f int,
        gender_m int, gender_o int, freq_purch_prior double, avg_purch_amt_prior double,
        num_rec_prior bigint, percent_view_prior double, percent_comp_prior double""",
    "route_requests": "*request_id bigint, route string, reason string",
    "rejected_requests": """
        *request_id bigint, entry_type string, customer_id string, age double, income double,
        gender string, join_date bigint, reason string""",
    "request_features": """
        *request_id bigint, route string, age double, income double, null_info int,
        days_joined int, gender_f int, gender_m int, gender_o int, freq_purch_prior double,
        avg_purch_amt_prior double, num_rec_prior bigint, percent_view_prior double,
        percent_comp_prior double""",
    "score_completion": "*person string, *offer_id string, probability double",
    "score_spend_uplift": """
        *person string, *offer_id string, offer_spend double, baseline_spend double,
        uplift_rev double""",
    "recommend_all_customers": """
        *person string, *offer_rank int, offer_id string, difficulty bigint, probability double,
        uplift_rev double, net_uplift double, expected_uplift double""",
    "send_plan_forecast": """
        *offer_id string, reward bigint, sends bigint, expected_completions double,
        expected_reward_cost double, expected_uplift double""",
    "recommend_default": """
        *request_id bigint, *offer_rank int, offer_id string, probability double,
        net_uplift double, expected_uplift double""",
    "recommend_by_group_means": """
        *person string, *offer_rank int, offer_id string, probability double, net_uplift double,
        expected_uplift double""",
    "recommend_offers": """
        *request_id bigint, *offer_rank int, route string, offer_id string, probability double,
        offer_spend double, baseline_spend double, net_uplift double, expected_uplift double""",
    "audit_earned_rewards": """
        *person string, *offer_id string, *time_rec bigint, valid_spend double,
        time_earned bigint, time_logged bigint, status string""",
    "spend_between_offers": """
        *segment string, *state string, members bigint, hours bigint, purchases bigint,
        revenue double, daily_spend double""",
    "feature_drift": """
        *population string, *feature string, n bigint, scored_mean double, history_mean double,
        n_outside bigint, distance double""",
    "update_campaign_study": """
        *offer_id string, receipts bigint, exposed bigint, successes bigint,
        expected_uplift double, lift_rank int, old_uplift double, old_rank int,
        mean_income double, mean_days_joined double, new_receipts bigint,
        changed_receipts bigint""",
    "release_tuned_models": """
        *role string, *scope string, *setting string, loss string, n_rows bigint,
        valid_score double, is_best boolean, test_score double, answers bigint""",
    "backtest_recommendations": """
        *person string, *offer_id string, *time_rec bigint, success int, amount double,
        probability double, net_uplift double, expected_uplift double, offer_rank int""",
}


def assert_schema_and_key(query_name: str, df: DataFrame) -> list[Row]:
    """Assert that a query result has the expected schema and unique keys, and return its rows."""
    columns = [column.split() for column in EXPECTED_SCHEMAS[query_name].split(",")]
    assert df.dtypes == [
        (column.lstrip("*"), dtype) for column, dtype in columns
    ], df.dtypes
    rows = df.collect()
    if key_columns := [column[1:] for column, _ in columns if column.startswith("*")]:
        assert len(
            {tuple(row[column] for column in key_columns) for row in rows}
        ) == len(rows)
    return rows
