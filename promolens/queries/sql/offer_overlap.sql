-- Response by the number of other valid offers that the customer held at the time of sending.
SELECT offer_id, others_held, count(*) AS receipts,
    count(time_view) / receipts AS view_rate,
    count(time_comp) / receipts AS success_rate
FROM (
    SELECT a.person, a.offer_id, a.time_rec, a.time_view, a.time_comp,
        least(count(*) - 1, 3)::INT AS others_held
    FROM offer_funnel a
    JOIN offer_funnel b ON a.person = b.person
        AND a.time_rec BETWEEN b.time_rec AND b.effect_timeout
    WHERE a.duration_h >= 0
    GROUP BY ALL
)
GROUP BY offer_id, others_held
