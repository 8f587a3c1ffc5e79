-- Each receipt with its earliest view.
SELECT r.person, r.offer_id, r.time AS time_rec,
    min(v.time_view) AS time_view, min(v.view_gap) AS view_gap
FROM split_event_log r
LEFT JOIN nearest_receipt_gap v
    ON r.person = v.person AND r.offer_id = v.offer_id AND r.time = v.time_rec
WHERE r.kind = 'receipt'
GROUP BY ALL
