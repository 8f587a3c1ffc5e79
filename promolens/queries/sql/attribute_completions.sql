-- Completions served one by one, each taking the latest viewed receipt that is live and unused.
WITH RECURSIVE logged AS (
    SELECT person, offer_id, time,
        row_number() OVER (PARTITION BY person, offer_id ORDER BY time) AS turn
    FROM split_event_log
    WHERE kind = 'completion'
),
viewed AS (
    SELECT person, offer_id,
        list({'seen': time_view, 'sent': time_rec, 'ends': time_rec + duration_h}
            ORDER BY time_view DESC) AS waiting
    FROM attribute_views JOIN clean_offers ON offer_id = id
    WHERE time_view IS NOT NULL
    GROUP BY ALL
),
served AS (
    SELECT person, offer_id, 0::BIGINT AS turn, waiting[0] AS winner, waiting FROM viewed
    UNION ALL
    SELECT person, offer_id, turn, winner, list_filter(waiting, lambda r: r IS DISTINCT FROM winner)
    FROM (
        SELECT c.person, c.offer_id, c.turn, s.waiting,
            list_filter(s.waiting, lambda r: r.seen <= c.time AND c.time <= r.ends)[1] AS winner
        FROM served s
        JOIN logged c ON c.person = s.person AND c.offer_id = s.offer_id AND c.turn = s.turn + 1
    )
)
SELECT person, offer_id, time AS time_comp, winner.sent AS time_rec, winner.seen AS time_view
FROM logged LEFT JOIN served USING (person, offer_id, turn)
