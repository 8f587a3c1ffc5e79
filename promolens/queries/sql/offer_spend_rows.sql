-- Successes below the 90th percentile of all receipts' amounts.
SELECT person, offer_id, time_rec, amount,
    (SELECT round(quantile_cont(amount, 0.9), 11) FROM receipt_features) AS cutoff,
    coalesce(age, 0) AS age, coalesce(income, 0) AS income, null_info,
    coalesce(days_joined, 0) AS days_joined, gender_f, gender_m, gender_o,
    freq_purch_prior, avg_purch_amt_prior, num_rec_prior, percent_view_prior, percent_comp_prior
FROM receipt_features
WHERE success = 1 AND amount < (SELECT round(quantile_cont(amount, 0.9), 11) FROM receipt_features)
