-- Each scored population's features against those of the receipts.
WITH cells AS MATERIALIZED (
    SELECT population, feature, coalesce(value, 0)::DOUBLE AS value
    FROM (
        SELECT 'history' AS population, * FROM receipt_features
        UNION ALL BY NAME SELECT 'members' AS population, * FROM customer_features
        UNION ALL BY NAME SELECT route AS population, * FROM request_features
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (
        age, income, null_info, days_joined, gender_f, gender_m, gender_o, freq_purch_prior,
        avg_purch_amt_prior, num_rec_prior, percent_view_prior, percent_comp_prior))
),
learned AS (
    SELECT feature, avg(value) AS history_mean, min(value) AS lowest, max(value) AS highest
    FROM cells WHERE population = 'history' GROUP BY feature
),
shares AS MATERIALIZED (
    SELECT DISTINCT *, cume_dist() OVER (PARTITION BY population, feature ORDER BY value) AS share
    FROM cells
),
probes AS (
    SELECT scored.population, feature, value + 1e-9 AS x
    FROM (SELECT DISTINCT population FROM cells WHERE population <> 'history') scored
    JOIN shares ON shares.population IN (scored.population, 'history')
),
distances AS (
    SELECT p.population, p.feature,
        max(abs(coalesce(own.share, 0) - coalesce(past.share, 0))) AS distance
    FROM probes p
    ASOF LEFT JOIN shares own
        ON own.population = p.population AND own.feature = p.feature AND x >= own.value
    ASOF LEFT JOIN (SELECT * FROM shares WHERE population = 'history') past
        ON past.feature = p.feature AND x >= past.value
    GROUP BY ALL
)
SELECT population, feature, count(*) AS n, avg(value) AS scored_mean, history_mean,
    count(*) FILTER (value < lowest - 1e-9 OR value > highest + 1e-9) AS n_outside, distance
FROM cells
JOIN learned USING (feature)
JOIN distances USING (population, feature)
GROUP BY population, feature, history_mean, distance
