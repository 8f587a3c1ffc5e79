-- Credited completions with the number of purchases in their hour.
SELECT c.person, offer_id, time_comp, coalesce(in_hour, 0) AS purchases
FROM completion_purchases c
LEFT JOIN ranked_purchases p ON p.person = c.person AND p.time = time_comp AND place = 1
