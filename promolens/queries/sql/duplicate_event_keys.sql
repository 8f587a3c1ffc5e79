-- How often the keys of each kind of event repeat.
SELECT kind,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    count(n) AS n_keys,
    count(*) FILTER (n > 1) AS repeated_keys,
    n_rows - n_keys AS extra_rows,
    coalesce(max(n), 0) AS max_rows
FROM (SELECT unnest(['receipt', 'view', 'completion', 'purchase']) AS kind)
LEFT JOIN (
    SELECT kind, count(*) AS n FROM usable_events GROUP BY kind, person, offer_id, time
) USING (kind)
GROUP BY kind
