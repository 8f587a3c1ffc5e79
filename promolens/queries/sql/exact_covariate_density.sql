-- Kernel densities per variable and offer, summed over the values without binning.
WITH observed AS (
    SELECT *, variable IN ('amount', 'avg_purch_amt_prior') AS clipped
    FROM receipt_variables
    WHERE value IS NOT NULL
),
groups AS (
    SELECT variable, offer_id, stddev_samp(value) * pow(count(*), -0.2) AS h,
        greatest(min(value) - 3 * h, if(bool_or(clipped), 0, NULL)) AS low,
        least(max(value) + 3 * h, if(bool_or(clipped), 50, NULL)) AS high
    FROM observed
    GROUP BY variable, offer_id
    HAVING count(DISTINCT value) >= 2
),
grid AS (SELECT *, unnest(range(100))::INT AS point FROM groups WHERE low < high),
tallied AS (SELECT variable, offer_id, value, count(*) AS n FROM observed GROUP BY ALL)
SELECT variable, offer_id, point, x,
    sum(n * exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) / sum(n) AS density
FROM (SELECT *, low + point * (high - low) / 99 AS x FROM grid)
JOIN tallied USING (variable, offer_id)
GROUP BY ALL
