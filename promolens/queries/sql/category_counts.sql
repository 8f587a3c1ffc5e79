-- The distinct values of four fields, with their frequencies.
SELECT field, category, count(*) AS n,
    if(category IS NULL, NULL, count(*) / sum(count(category)) OVER (PARTITION BY field)) AS share
FROM (
    SELECT 'offer_type' AS field, offer_type AS category FROM offers
    UNION ALL SELECT 'gender', gender FROM profiles
    UNION ALL SELECT 'event', event FROM offer_events
    UNION ALL SELECT 'offer_id', offer_id FROM parse_event_payloads
)
GROUP BY field, category
