-- Deliveries, missing client times, worst lateness and late counts per channel.
WITH d AS (
    SELECT channel, request_ts,
           (epoch_us(received_at) - epoch_us(request_ts)) / 1000000.0 AS late
    FROM score_requests
)
SELECT channel, COUNT(*) AS N_DELIVERIES, COUNT(*) - COUNT(request_ts) AS N_NO_TIME, MAX(late) AS MAX_LATENESS_S,
       COUNT(*) FILTER (WHERE late > 3600) AS N_LATE_1H, COUNT(*) FILTER (WHERE late > 259200) AS N_LATE_72H
FROM d GROUP BY channel
