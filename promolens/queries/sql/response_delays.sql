-- Hours from receipt to view and from view to completion.
SELECT offer_id, stage, count(*) AS n, avg(delay) AS mean_hours,
    quantile_cont(delay, 0.5) AS median_hours, quantile_cont(delay, 0.9) AS p90_hours,
    max(delay) AS max_hours
FROM (
    SELECT offer_id, 'view' AS stage, time_view - time_rec AS delay FROM offer_funnel
    UNION ALL
    SELECT offer_id, 'completion', time_comp - time_view FROM offer_funnel
)
WHERE delay IS NOT NULL
GROUP BY ALL
