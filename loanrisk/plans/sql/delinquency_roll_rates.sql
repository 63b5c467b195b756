-- Moves between the states of neighbouring months, found by joining each month with the next.
WITH months AS (
    SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance
), moves AS (
    SELECT a.STATUS AS FROM_STATUS, b.STATUS AS TO_STATUS, COUNT(*) AS N_MOVES
    FROM months a JOIN months b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1
    WHERE a.STATUS IS NOT NULL AND b.STATUS IS NOT NULL GROUP BY ALL
)
SELECT FROM_STATUS, TO_STATUS, N_MOVES, N_MOVES / SUM(N_MOVES) OVER (PARTITION BY FROM_STATUS) AS SHARE FROM moves
