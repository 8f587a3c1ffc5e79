-- Quality of a customer's mean earlier purchase as a predictor of spend.
SELECT scope, count(*) AS n, avg(pow(amount - avg_purch_amt_prior, 2)) AS mse,
    if(count(DISTINCT amount) > 1, 1 - mse / var_pop(amount), NULL) AS r2
FROM (SELECT *, unnest([offer_id, 'all']) AS scope FROM offer_spend_rows)
GROUP BY scope
