-- The lift ranking within each customer group.
SELECT segment, offer_id,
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
        PARTITION BY segment ORDER BY expected_uplift DESC NULLS LAST, offer_id
    )::INT AS lift_rank
FROM segmented_receipts
GROUP BY segment, offer_id
