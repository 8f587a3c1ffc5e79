-- View and success rates with and without each channel.
SELECT channel, uses_channel, offer_type,
    count(DISTINCT offer_id) AS n_offers,
    count(*) AS receipts,
    count(time_view) AS exposed,
    sum(success)::BIGINT AS successes,
    exposed / receipts AS view_rate,
    successes / receipts AS success_rate
FROM (
    SELECT *, unnest(['web', 'email', 'mobile', 'social']) AS channel,
        unnest([web, email, mobile, social]) AS uses_channel
    FROM receipt_features
    WHERE offer_id IN (SELECT id FROM offers)
)
GROUP BY channel, uses_channel, offer_type
