-- Profiles with the join date, where the number is one.
SELECT *,
    CASE WHEN became_member_on BETWEEN 10000000 AND 99999999
        THEN try_strptime(became_member_on::VARCHAR, '%Y%m%d')::DATE
    END AS joined
FROM profiles
