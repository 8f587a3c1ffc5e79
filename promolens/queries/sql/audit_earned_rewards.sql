-- Each rewarded receipt with the hours at which it was earned and logged.
WITH rewarded AS (SELECT * FROM offer_funnel WHERE offer_type IN ('bogo', 'discount')),
running AS (
    SELECT r.person, r.offer_id, time_rec, difficulty, time, sum(e.amount) AS spend,
        sum(sum(e.amount)) OVER (PARTITION BY r.person, r.offer_id, time_rec ORDER BY time)
            AS so_far
    FROM rewarded r
    JOIN usable_events e
        ON e.person = r.person AND kind = 'purchase' AND time BETWEEN time_rec AND effect_timeout
    GROUP BY r.person, r.offer_id, time_rec, difficulty, time
),
earned AS (
    SELECT person, offer_id, time_rec, sum(spend) AS spend,
        min(time) FILTER (so_far >= difficulty - 1e-6) AS time_earned
    FROM running
    GROUP BY ALL
),
audited AS (
    SELECT r.person, r.offer_id, r.time_rec, coalesce(spend, 0) AS valid_spend, time_earned,
        coalesce(min(time) FILTER (time = time_earned), min(time)) AS time_logged
    FROM rewarded r
    LEFT JOIN earned USING (person, offer_id, time_rec)
    LEFT JOIN usable_events e
        ON e.person = r.person AND e.offer_id = r.offer_id AND kind = 'completion'
        AND time BETWEEN r.time_rec AND effect_timeout
    GROUP BY r.person, r.offer_id, r.time_rec, spend, time_earned
)
SELECT *,
    CASE WHEN time_earned IS NULL THEN if(time_logged IS NULL, 'not_reached', 'unearned')
        WHEN time_logged IS NULL THEN 'unlogged'
        ELSE if(time_logged = time_earned, 'confirmed', 'mistimed')
    END AS status
FROM audited
