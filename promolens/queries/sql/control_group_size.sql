-- Who was sent an offer and who never was.
WITH offered AS (
    SELECT DISTINCT person FROM offer_events WHERE event = 'offer received' AND person IS NOT NULL
),
buying AS (
    SELECT DISTINCT person FROM offer_events WHERE event = 'transaction' AND person IS NOT NULL
)
SELECT
    (SELECT count(*) FROM offered) AS recipients,
    (SELECT count(*) FROM buying) AS buyers,
    (SELECT count(*) FROM profiles) AS members,
    (SELECT count(*) FROM buying ANTI JOIN offered USING (person)) AS buyers_never_offered,
    (SELECT count(*) FROM profiles ANTI JOIN offered ON id = person) AS members_never_offered
