-- Ten equal bins of age and of income for each gender.
WITH observed AS (
    SELECT gender, unnest(['age', 'income']) AS variable, unnest([age::DOUBLE, income]) AS value
    FROM profiles
    WHERE gender IS NOT NULL
),
known AS (SELECT * FROM observed WHERE NOT isnan(value)),
ranges AS (
    SELECT variable, gender,
        min(value) - if(min(value) = max(value), 0.5, 0) AS a,
        max(value) + if(min(value) = max(value), 0.5, 0) AS b
    FROM known
    GROUP BY ALL
)
SELECT variable, gender, bin, a + bin * (b - a) / 10 AS lo, a + (bin + 1) * (b - a) / 10 AS hi,
    count(*) FILTER (bin = if(value = b, 9, floor(10 * (value - a) / (b - a)))) AS n
FROM (SELECT *, unnest(range(10))::INT AS bin FROM ranges) JOIN known USING (variable, gender)
GROUP BY ALL
