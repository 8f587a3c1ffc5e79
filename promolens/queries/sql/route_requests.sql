-- How each request is served, or why it is rejected.
SELECT request_id, if(accepted, verdict, 'rejected') AS route, if(accepted, NULL, verdict) AS reason
FROM checked_requests
