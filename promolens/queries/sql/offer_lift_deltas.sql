-- Each offer's viewers against their own past.
WITH buyers AS (
    SELECT offer_id, count(*) AS prior_buyers,
        avg(time_rec / num_purch_prior) AS prior_freq,
        avg(time_comp / (num_purch_prior + 1)) FILTER (success = 1) AS new_freq
    FROM receipt_features
    WHERE time_view IS NOT NULL AND num_purch_prior > 0
    GROUP BY offer_id
)
SELECT offer_id,
    exposed / receipts AS view_rate,
    successes / nullif(exposed, 0) AS comp_rate,
    coalesce(prior_buyers, 0) / nullif(exposed, 0) AS prior_buy_rate,
    prior_freq,
    new_freq,
    comp_rate - prior_buy_rate AS lift_comp,
    (net_amt - prior_amt) / nullif(prior_amt, 0) AS incre_amt,
    (new_freq - prior_freq) / nullif(prior_freq, 0) AS incre_freq
FROM offer_lift LEFT JOIN buyers USING (offer_id)
