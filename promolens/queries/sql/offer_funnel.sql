-- Each receipt with its offer's terms and its outcome.
SELECT person, offer_id, time_rec,
    offer_type, difficulty, reward, duration_h, web, email, mobile, social,
    v.time_view,
    time_rec + duration_h AS effect_timeout,
    coalesce(c.time_comp, i.time_trans) AS time_comp,
    coalesce(c.time_trans, i.time_trans) AS time_trans,
    coalesce(c.amount, i.amount) AS amount
FROM attribute_views v
LEFT JOIN completion_purchases c USING (person, offer_id, time_rec)
LEFT JOIN attribute_informational i USING (person, offer_id, time_rec)
LEFT JOIN clean_offers ON offer_id = id
