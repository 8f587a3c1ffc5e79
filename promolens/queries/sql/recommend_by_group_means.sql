-- Each member's best offers by the means of their gender and income group.
WITH members AS (
    SELECT id AS person,
        [gender_f, gender_m, gender_o,
            CASE WHEN income < 35000 THEN 0 WHEN income >= 70000 THEN 2 ELSE 1 END] AS cohort
    FROM clean_profiles
),
chances AS (
    SELECT cohort, offer_id, avg(success) AS probability
    FROM receipt_features JOIN members USING (person) GROUP BY ALL
),
with_offer AS (
    SELECT cohort, offer_id, avg(amount) AS spend
    FROM offer_spend_rows JOIN members USING (person) GROUP BY ALL
),
without_offer AS (
    SELECT cohort, avg(amount) AS usual
    FROM baseline_spend_rows JOIN members USING (person) GROUP BY ALL
),
candidates AS (
    SELECT cohort, offer_id, probability,
        if(abs(spend - usual - difficulty) <= 1e-9, 0, spend - usual - difficulty) AS net_uplift,
        net_uplift * probability AS expected_uplift
    FROM chances
    JOIN with_offer USING (cohort, offer_id)
    JOIN without_offer USING (cohort)
    JOIN offers ON offer_id = id
)
SELECT person,
    row_number() OVER (PARTITION BY person ORDER BY expected_uplift DESC, offer_id)::INT
        AS offer_rank,
    offer_id, probability, net_uplift, expected_uplift
FROM members JOIN candidates USING (cohort)
WHERE expected_uplift >= 0
QUALIFY offer_rank <= 3
