-- The payload keys that each event name uses.
SELECT event, entry.key AS payload_key, count(*) AS n_entries,
    count(*) FILTER (length(entry.value) > 1) AS n_filled
FROM (SELECT event, unnest(map_entries(value)) AS entry FROM offer_events)
GROUP BY ALL
