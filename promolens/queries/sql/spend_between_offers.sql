-- Spend by customer group and offer state, from one row per member and hour.
WITH bought AS (
    SELECT person, time AS hour, count(*) AS purchases, sum(amount) AS revenue
    FROM usable_events
    WHERE kind = 'purchase' AND time BETWEEN 0 AND 714
    GROUP BY ALL
),
covered AS (
    SELECT person, hour, if(bool_or(hour >= time_view), 'viewed', 'unviewed') AS state
    FROM offer_funnel
    JOIN range(715) calendar(hour) ON hour BETWEEN time_rec AND effect_timeout
    GROUP BY person, hour
),
states AS (
    SELECT person, coalesce(state, 'no_offer') AS state, count(*) AS hours,
        coalesce(sum(purchases), 0) AS purchases, coalesce(sum(revenue), 0) AS revenue
    FROM (SELECT id AS person, unnest(range(715)) AS hour FROM clean_profiles)
    LEFT JOIN covered USING (person, hour)
    LEFT JOIN bought USING (person, hour)
    WHERE person NOT IN (
        SELECT person FROM bought GROUP BY person HAVING 24 * sum(purchases) / 715 > 10)
    GROUP BY 1, 2
)
SELECT segment, state, count(DISTINCT person) AS members, sum(hours)::BIGINT AS hours,
    sum(purchases)::BIGINT AS purchases, sum(revenue) AS revenue,
    24 * sum(revenue) / sum(hours) AS daily_spend
FROM (
    SELECT *, unnest([
        'all',
        if(gender_f = 1, 'female', NULL),
        if(gender_m = 1, 'male', NULL),
        if(null_info = 1, 'no_details', NULL),
        CASE WHEN income < 35000 THEN 'income_low' WHEN income >= 70000 THEN 'income_high'
            WHEN income > 35000 THEN 'income_mid' END,
        CASE WHEN days_joined <= 365 THEN 'tenure_short' WHEN days_joined < 730 THEN 'tenure_mid'
            WHEN days_joined > 730 THEN 'tenure_long' END
    ]) AS segment
    FROM states
    JOIN clean_profiles ON id = person
)
WHERE segment IS NOT NULL
GROUP BY segment, state
