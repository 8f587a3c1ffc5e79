-- Purchases that neither a completion nor an advertisement took.
SELECT person, time_trans, amount FROM unattached_purchases WHERE offer_id IS NULL
