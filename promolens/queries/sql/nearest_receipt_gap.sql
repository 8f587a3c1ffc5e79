-- Each view with the latest receipt at or before it.
SELECT v.person, v.offer_id, v.time AS time_view, r.time AS time_rec, v.time - r.time AS view_gap,
    r.time IS NOT NULL
        AND v.time = min(v.time) OVER (PARTITION BY v.person, v.offer_id, r.time) AS first_view
FROM (SELECT * FROM split_event_log WHERE kind = 'view') v
ASOF LEFT JOIN (SELECT * FROM split_event_log WHERE kind = 'receipt') r
    ON v.person = r.person AND v.offer_id = r.offer_id AND v.time >= r.time
