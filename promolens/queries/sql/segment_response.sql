-- Each customer group's response to each type of offer.
SELECT segment, offer_type,
    count(*) AS receipts,
    count(DISTINCT person) AS customers,
    sum(success)::BIGINT AS successes,
    successes / receipts AS success_rate,
    avg(amount) FILTER (success = 1) AS mean_spend,
    avg(amount - difficulty) FILTER (success = 1) AS mean_above_minimum
FROM segmented_receipts
WHERE offer_type IS NOT NULL
GROUP BY segment, offer_type
