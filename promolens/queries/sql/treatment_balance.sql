-- Each offer's recipients against those of all other offers.
WITH sides AS (
    SELECT variable, target AS offer_id,
        count(value) FILTER (v.offer_id = target) AS n,
        avg(value) FILTER (v.offer_id = target) AS offer_mean,
        avg(value) FILTER (v.offer_id <> target) AS rest_mean,
        var_samp(value) FILTER (v.offer_id = target)
            + var_samp(value) FILTER (v.offer_id <> target) AS variances
    FROM receipt_variables v
    JOIN (SELECT DISTINCT variable, offer_id AS target FROM receipt_variables) USING (variable)
    WHERE variable <> 'amount'
    GROUP BY variable, target
)
SELECT * EXCLUDE (variances), (offer_mean - rest_mean) / sqrt(nullif(variances, 0) / 2) AS std_diff
FROM sides
