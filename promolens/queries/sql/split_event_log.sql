-- Distinct offer events with their copies, and every purchase.
SELECT *, count(*) AS copies FROM usable_events WHERE kind <> 'purchase' GROUP BY ALL
UNION ALL
SELECT *, 1 FROM usable_events WHERE kind = 'purchase'
