-- Kernel densities of spend per customer group and offer, summed over the values without binning.
WITH observed AS (SELECT segment, offer_id, amount AS value FROM segmented_receipts),
groups AS (
    SELECT segment, offer_id, stddev_samp(value) * pow(count(*), -0.2) AS h,
        greatest(min(value) - 3 * h, 0) AS low,
        least(max(value) + 3 * h, 50) AS high
    FROM observed
    GROUP BY segment, offer_id
    HAVING count(DISTINCT value) >= 2
),
grid AS (SELECT *, unnest(range(100))::INT AS point FROM groups WHERE low < high),
tallied AS (SELECT segment, offer_id, value, count(*) AS n FROM observed GROUP BY ALL)
SELECT segment, offer_id, point, x,
    sum(n * exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) / sum(n) AS density
FROM (SELECT *, low + point * (high - low) / 99 AS x FROM grid)
JOIN tallied USING (segment, offer_id)
GROUP BY ALL
