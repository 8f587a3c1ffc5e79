-- The usable logged rows by kind, repeats included.
SELECT * FROM (
    SELECT
        CASE event WHEN 'offer received' THEN 'receipt' WHEN 'offer viewed' THEN 'view'
            WHEN 'offer completed' THEN 'completion' WHEN 'transaction' THEN 'purchase'
        END AS kind,
        person,
        if(event = 'transaction', NULL, offer_id) AS offer_id,
        time,
        if(event = 'transaction', amount, NULL) AS amount
    FROM parse_event_payloads
)
WHERE kind IS NOT NULL AND person IS NOT NULL AND time IS NOT NULL
    AND (offer_id IS NOT NULL OR amount IS NOT NULL)
