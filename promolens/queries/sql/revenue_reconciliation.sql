-- Daily revenue by what prompted it.
SELECT floor(time / 24)::BIGINT AS campaign_day,
    count(logged) AS purchases,
    sum(logged) AS revenue,
    coalesce(sum(attached), 0) AS completion_revenue,
    coalesce(sum(converted), 0) AS informational_revenue,
    coalesce(sum(organic), 0) AS organic_revenue,
    coalesce(sum(repeated), 0) AS double_counted
FROM (
    SELECT time, amount AS logged FROM ranked_purchases
    UNION ALL BY NAME
    SELECT time_trans AS time, amount AS attached, amount * (offers_served - 1) AS repeated
    FROM completion_purchases
    WHERE time_trans IS NOT NULL
    GROUP BY person, time_trans, amount, offers_served
    UNION ALL BY NAME
    SELECT time_trans AS time, amount AS converted FROM attribute_informational
    UNION ALL BY NAME
    SELECT time_trans AS time, amount AS organic FROM organic_purchases
)
GROUP BY campaign_day
