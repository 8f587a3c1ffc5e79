-- Every customer's totals of offers and organic purchases.
SELECT person,
    count(time_rec) AS received,
    count(time_view) AS viewed,
    count(time_comp) AS completed,
    count(organic) AS purchases,
    avg(organic) AS amount
FROM (
    SELECT person, time_rec, time_view, time_comp FROM offer_funnel
    UNION ALL BY NAME
    SELECT person, amount AS organic FROM organic_purchases
)
GROUP BY person
