-- The requests that cannot be answered.
SELECT request_id, entry_type, customer_id, age, income, gender, join_date, verdict AS reason
FROM checked_requests
WHERE NOT accepted
