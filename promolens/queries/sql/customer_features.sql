-- Every member's twelve features on the default scoring date.
SELECT id AS person, c.age, c.income, null_info,
    coalesce(DATE '2024-08-01' - joined, 0)::INT AS days_joined,
    gender_f, gender_m, gender_o,
    coalesce(714 / purchases, 0) AS freq_purch_prior,
    coalesce(spend, 0) AS avg_purch_amt_prior,
    coalesce(received, 0) AS num_rec_prior,
    coalesce(viewed / received, 0) AS percent_view_prior,
    coalesce(completed / received, 0) AS percent_comp_prior
FROM clean_profiles c
JOIN dated_profiles USING (id)
LEFT JOIN (
    SELECT person AS id, count(*) AS purchases, avg(amount) AS spend
    FROM organic_purchases GROUP BY person
) USING (id)
LEFT JOIN (
    SELECT person AS id, count(*) AS received, count(time_view) AS viewed,
        count(time_comp) AS completed
    FROM offer_funnel GROUP BY person
) USING (id)
