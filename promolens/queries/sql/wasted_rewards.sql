-- Rewards paid for completions that no viewed receipt prompted.
SELECT id AS offer_id, reward,
    count(time_comp) AS completions,
    count(time_rec) AS credited,
    completions - credited AS uncredited,
    count(DISTINCT person) FILTER (time_rec IS NULL) AS customers_uncredited,
    completions * reward AS rewards_paid,
    uncredited * reward AS rewards_wasted,
    uncredited / nullif(completions, 0) AS wasted_share
FROM offers LEFT JOIN attribute_completions c ON c.offer_id = id
GROUP BY id, reward
