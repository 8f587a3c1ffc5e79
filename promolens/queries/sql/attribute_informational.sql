-- Advertisements that were given a purchase.
SELECT * FROM unattached_purchases WHERE offer_id IS NOT NULL
