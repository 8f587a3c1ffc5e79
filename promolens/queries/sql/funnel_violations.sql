-- The events that break attribution's assumptions.
SELECT 'repeated_' || kind AS problem, person, offer_id, time, copies - 1 AS n
FROM split_event_log WHERE kind IN ('receipt', 'view') AND copies > 1
UNION ALL
SELECT if(time_rec IS NULL, 'view_without_receipt', 'second_view'), person, offer_id, time_view, 1
FROM nearest_receipt_gap WHERE NOT first_view
UNION ALL
SELECT if(purchases = 0, 'no_purchase', 'several_purchases'), person, offer_id, time_comp,
    abs(purchases - 1)
FROM completion_hours WHERE purchases <> 1
