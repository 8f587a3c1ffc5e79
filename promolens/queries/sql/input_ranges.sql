-- The extremes of the raw tables.
SELECT
    (SELECT min(became_member_on) FROM profiles) AS first_joined,
    (SELECT max(became_member_on) FROM profiles) AS last_joined,
    (SELECT min(time) FROM offer_events) AS first_hour,
    (SELECT max(time) FROM offer_events) AS last_hour,
    max(len(channels))::INT AS max_channels,
    max(reward) FILTER (offer_type = 'informational') AS max_informational_reward
FROM offers
