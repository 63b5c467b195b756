-- Logged rows and whether they reach the minimum of 30.
SELECT COUNT(*) AS N_LIVE, COUNT(*) >= 30 AS ENOUGH FROM prediction_log
