-- The catalogue with validity in hours and one flag per channel.
SELECT id, offer_type, difficulty, reward, duration * 24 AS duration_h,
    list_contains(channels, 'web')::INT AS web,
    list_contains(channels, 'email')::INT AS email,
    list_contains(channels, 'mobile')::INT AS mobile,
    list_contains(channels, 'social')::INT AS social
FROM offers
