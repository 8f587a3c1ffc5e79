-- Credited completions with the largest purchase of their hour.
SELECT c.person, offer_id, time_rec, time_comp, p.time AS time_trans, amount,
    count(*) OVER (PARTITION BY c.person, time_comp) AS offers_served
FROM attribute_completions c
LEFT JOIN ranked_purchases p ON p.person = c.person AND p.time = time_comp AND place = 1
WHERE time_rec IS NOT NULL
