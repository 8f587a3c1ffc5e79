-- What each stage of attribution takes in and credits.
SELECT
    count(*) FILTER (kind = 'receipt') AS receipts,
    count(*) FILTER (kind = 'view') AS views,
    count(*) FILTER (kind = 'completion') AS completions,
    count(*) FILTER (kind = 'purchase') AS purchases,
    (
        SELECT count(*) - count(DISTINCT (person, offer_id, v.time_view))
        FROM nearest_receipt_gap v JOIN attribute_views USING (person, offer_id)
    ) AS ambiguous_views,
    (SELECT count(time_view) FROM attribute_views) AS attributed_views,
    (SELECT count(*) FROM completion_purchases) AS credited_completions,
    (SELECT count(*) FROM unattached_purchases) AS unattached_purchases,
    (SELECT count(*) FROM attribute_informational) AS informational_conversions,
    (SELECT count(time_trans) FROM offer_funnel) AS receipts_with_purchase,
    (SELECT count(*) FROM organic_purchases) AS organic
FROM split_event_log
