-- Mean revenue per send of each catalogue offer.
SELECT offer_id, offer_type, difficulty, reward,
    avg(amount) AS mean_amount,
    avg(avg_purch_amt_prior) AS mean_prior_amount,
    mean_amount - reward AS net_amount,
    row_number() OVER (ORDER BY mean_amount, offer_id)::INT AS amount_rank
FROM receipt_features
WHERE offer_id IN (SELECT id FROM offers)
GROUP BY offer_id, offer_type, difficulty, reward
