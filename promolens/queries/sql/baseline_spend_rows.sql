-- Members whose mean organic purchase is below the 90th percentile of these means.
SELECT person, purchases, amount, quantile_cont(amount, 0.9) OVER () AS cutoff,
    coalesce(age, 0) AS age, coalesce(income, 0) AS income, null_info,
    coalesce(days_joined, 0) AS days_joined, gender_f, gender_m, gender_o
FROM (SELECT person, count(*) AS purchases, avg(amount) AS amount FROM organic_purchases GROUP BY 1)
JOIN clean_profiles ON person = id
QUALIFY cutoff - amount > 1e-9
