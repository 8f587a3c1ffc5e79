-- Purchases that no completion took, each served to the advertisement that it converts, if any.
WITH RECURSIVE spare AS (
    SELECT person, time, amount,
        row_number() OVER (PARTITION BY person ORDER BY time, place) AS turn
    FROM ranked_purchases p
    WHERE place > 1 OR NOT EXISTS (
        SELECT 1 FROM completion_purchases c WHERE c.person = p.person AND c.time_comp = p.time
    )
),
adverts AS (
    SELECT person,
        list({'seen': time_view, 'sent': time_rec, 'offer': offer_id, 'ends': time_rec + duration_h}
            ORDER BY time_view DESC, time_rec DESC, offer_id DESC) AS waiting
    FROM attribute_views
    ANTI JOIN completion_purchases USING (person, offer_id, time_rec)
    JOIN clean_offers ON offer_id = id
    WHERE time_view IS NOT NULL AND offer_type = 'informational'
    GROUP BY person
),
served AS (
    SELECT person, 0::BIGINT AS turn, waiting[0] AS winner, waiting FROM adverts
    UNION ALL
    SELECT person, turn, winner, list_filter(waiting, lambda r: r IS DISTINCT FROM winner)
    FROM (
        SELECT p.person, p.turn, s.waiting,
            list_filter(s.waiting, lambda r: r.seen <= p.time AND p.time <= r.ends)[1] AS winner
        FROM served s JOIN spare p ON p.person = s.person AND p.turn = s.turn + 1
    )
)
SELECT person, winner.offer AS offer_id, winner.sent AS time_rec, winner.seen AS time_view,
    time AS time_trans, amount
FROM spare LEFT JOIN served USING (person, turn)
