-- The logged rows of each offer by event name.
SELECT offer_id, event, offer_type, count(*) AS n
FROM parse_event_payloads LEFT JOIN offers ON offer_id = id
WHERE offer_id IS NOT NULL AND event IS NOT NULL
GROUP BY ALL
