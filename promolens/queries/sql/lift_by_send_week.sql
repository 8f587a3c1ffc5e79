-- The lift ranking per week of sending.
SELECT send_week, offer_id,
    count(*) AS receipts,
    count(time_view) AS exposed,
    sum(success)::BIGINT AS successes,
    successes / receipts AS prob_comp,
    avg(amount - reward) FILTER (success = 1) AS net_amt,
    avg(avg_purch_amt_prior) FILTER (
        time_view IS NOT NULL AND (success = 1 AND amount = reward) IS NOT TRUE
    ) AS prior_amt,
    prob_comp * (net_amt - prior_amt) AS expected_uplift,
    row_number() OVER (
        PARTITION BY send_week ORDER BY expected_uplift DESC NULLS LAST, offer_id
    )::INT AS lift_rank,
    count(*) FILTER (success = 0 AND time_rec + duration_h > 714) AS still_open
FROM (SELECT *, floor(time_rec / 168)::BIGINT AS send_week FROM receipt_features)
GROUP BY send_week, offer_id
