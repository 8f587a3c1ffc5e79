-- Successes and failures of each catalogue offer.
SELECT offer_id, offer_type, left(offer_id, 4) || offer_type AS label, receipts, successes,
    receipts - successes AS failures, prob_comp AS success_rate,
    row_number() OVER (ORDER BY successes, offer_id)::INT AS success_rank
FROM offer_lift JOIN offers ON offer_id = id
