-- The twelve features of each request from a known or a new customer.
SELECT request_id, verdict AS route, c.* EXCLUDE (person)
FROM checked_requests JOIN customer_features c ON person = customer_id
WHERE verdict = 'existing'
UNION ALL
SELECT request_id, verdict, age, income, 0, (DATE '2024-08-01' - joined)::INT,
    (gender = 'F')::INT, (gender = 'M')::INT, (gender = 'O')::INT, 0, 0, 0, 0, 0
FROM checked_requests
WHERE verdict = 'new'
