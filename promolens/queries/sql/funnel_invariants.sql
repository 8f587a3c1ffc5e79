-- The five rules that attribution assumes.
SELECT rule_name, coalesce(wanted, 0)::BIGINT AS expected, actual, expected = actual AS ok
FROM (
    SELECT 'one_row_per_receipt' AS rule_name,
        (SELECT sum(copies) FROM split_event_log WHERE kind = 'receipt') AS wanted,
        count(*) AS actual
    FROM offer_funnel
    UNION ALL
    SELECT 'every_view_attributed',
        (SELECT sum(copies) FROM split_event_log WHERE kind = 'view'), count(time_view)
    FROM offer_funnel
    UNION ALL
    SELECT 'completion_credited_once', count(*), count(DISTINCT (person, offer_id, time_comp))
    FROM completion_hours
    UNION ALL
    SELECT 'completion_has_purchase', count(*), count(*) FILTER (purchases >= 1)
    FROM completion_hours
    UNION ALL
    SELECT 'completion_purchase_unique', count(*), count(*) FILTER (purchases <= 1)
    FROM completion_hours
)
