-- The offers of highest lift for each request without details.
SELECT request_id, lift_rank AS offer_rank, offer_id, prob_comp AS probability,
    net_amt - prior_amt AS net_uplift, expected_uplift
FROM route_requests JOIN (SELECT *, 'default' AS route FROM offer_lift) USING (route)
WHERE lift_rank <= 3 AND expected_uplift IS NOT NULL
