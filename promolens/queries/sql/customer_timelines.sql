-- The ordered history of every customer whom a request names.
SELECT person,
    row_number() OVER (
        PARTITION BY person
        ORDER BY time NULLS LAST,
            CASE event WHEN 'offer received' THEN 1 WHEN 'offer viewed' THEN 2
                WHEN 'transaction' THEN 3 WHEN 'offer completed' THEN 4 ELSE 5 END,
            event NULLS LAST, offer_id NULLS LAST, amount NULLS LAST
    ) AS seq,
    time, event, offer_id, offer_type, amount
FROM parse_event_payloads LEFT JOIN offers ON offer_id = id
WHERE person IN (SELECT customer_id FROM offer_requests)
