-- The full outer join of the log and the catalogue.
SELECT person, event, time, coalesce(offer_id, id) AS offer_id, amount,
    offer_type, difficulty, reward, duration_h, web, email, mobile, social,
    CASE WHEN id IS NULL THEN 'event_only' WHEN load_day IS NULL THEN 'offer_only' ELSE 'both'
    END AS side
FROM parse_event_payloads FULL JOIN clean_offers ON offer_id = id
