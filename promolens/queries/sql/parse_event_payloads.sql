-- Every logged row with the offer id and amount of its payload.
SELECT person, event, time, load_day,
    coalesce(nullif(value['offer_id'], ''), nullif(value['offer id'], '')) AS offer_id,
    CASE WHEN regexp_full_match(value['amount'], '-?[0-9]+(\.[0-9]+)?')
        THEN try_cast(value['amount'] AS DOUBLE)
    END AS amount
FROM offer_events
