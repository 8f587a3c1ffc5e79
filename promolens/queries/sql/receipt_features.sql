-- Members' receipts with their attributes and their history up to that hour.
WITH moments AS (SELECT DISTINCT person, time_rec FROM offer_funnel),
bought AS (
    SELECT m.person, m.time_rec, count(o.amount) AS purchases, avg(o.amount) AS mean_amount
    FROM moments m
    LEFT JOIN organic_purchases o ON o.person = m.person AND o.time_trans <= m.time_rec
    GROUP BY ALL
),
offered AS (
    SELECT m.person, m.time_rec,
        count(*) FILTER (f.time_rec < m.time_rec) AS num_rec_prior,
        count(*) FILTER (f.time_view < m.time_rec) AS num_view_prior,
        count(*) FILTER (f.time_comp < m.time_rec) AS num_comp_prior
    FROM moments m JOIN offer_funnel f ON f.person = m.person
    GROUP BY ALL
)
SELECT f.* EXCLUDE (effect_timeout, amount),
    coalesce(f.amount, 0) AS amount,
    p.* EXCLUDE (id),
    coalesce(time_rec / nullif(purchases, 0), 0) AS freq_purch_prior,
    coalesce(mean_amount, 0) AS avg_purch_amt_prior,
    num_rec_prior,
    coalesce(num_view_prior / nullif(num_rec_prior, 0), 0) AS percent_view_prior,
    coalesce(num_comp_prior / nullif(num_rec_prior, 0), 0) AS percent_comp_prior,
    purchases AS num_purch_prior,
    num_view_prior,
    num_comp_prior,
    (time_comp IS NOT NULL)::INT AS success
FROM offer_funnel f
JOIN bought USING (person, time_rec)
JOIN offered USING (person, time_rec)
JOIN clean_profiles p ON person = id
