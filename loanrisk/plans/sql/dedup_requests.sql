-- Deliveries collapsed per request_id with arrival span, count and payload equality.
SELECT request_id, MIN(received_at) AS FIRST_RECEIVED_AT, MAX(received_at) AS LAST_RECEIVED_AT,
       COUNT(*) AS N_DELIVERIES, COUNT(DISTINCT payload) = 1 AS SAME_PAYLOAD
FROM score_requests GROUP BY request_id
