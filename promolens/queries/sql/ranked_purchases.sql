-- Purchases numbered by falling amount within each customer's hour.
SELECT person, time, amount,
    row_number() OVER (PARTITION BY person, time ORDER BY amount DESC) AS place,
    count(*) OVER (PARTITION BY person, time) AS in_hour
FROM split_event_log
WHERE kind = 'purchase'
