-- Each instalment with its payments as a list; settled on the first day that the payments so far suffice.
WITH payments AS (
    SELECT DISTINCT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER,
           CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END AS due,
           CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS day,
           CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS owed,
           CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS paid
    FROM installments_payments
), instalments AS (
    SELECT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER AS n, due, MAX(COALESCE(owed, 0)) AS owed,
           SUM(COALESCE(paid, 0)) AS paid
    FROM payments GROUP BY ALL
), days AS (
    SELECT i.SK_ID_CURR, i.SK_ID_PREV, i.n, i.due, i.owed, i.paid, d.day,
           (SELECT SUM(COALESCE(p.paid, 0)) FROM payments p
            WHERE p.SK_ID_CURR IS NOT DISTINCT FROM i.SK_ID_CURR AND p.SK_ID_PREV IS NOT DISTINCT FROM i.SK_ID_PREV
              AND p.NUM_INSTALMENT_NUMBER IS NOT DISTINCT FROM i.n AND p.due IS NOT DISTINCT FROM i.due
              AND (d.day IS NULL OR p.day <= d.day)) AS so_far
    FROM instalments i JOIN (SELECT DISTINCT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER AS n, due, day FROM payments) d
      ON d.SK_ID_CURR IS NOT DISTINCT FROM i.SK_ID_CURR AND d.SK_ID_PREV IS NOT DISTINCT FROM i.SK_ID_PREV
     AND d.n IS NOT DISTINCT FROM i.n AND d.due IS NOT DISTINCT FROM i.due
), settled AS (
    SELECT SK_ID_CURR, SK_ID_PREV, n, due, ANY_VALUE(owed) AS owed, ANY_VALUE(paid) AS paid,
           BOOL_OR(so_far >= owed - 0.01) AS done, MIN(CASE WHEN so_far >= owed - 0.01 THEN day END) AS day
    FROM days GROUP BY ALL
)
SELECT SK_ID_CURR, COUNT(*) AS N_INSTALMENTS, COUNT(*) FILTER (NOT done) AS N_OPEN,
       COALESCE(SUM(owed - paid) FILTER (NOT done), 0) AS AMT_OPEN, COUNT(*) FILTER (done AND day > due) AS N_LATE,
       COALESCE(MAX(day - due) FILTER (done AND day > due), 0) AS MAX_DAYS_LATE
FROM settled GROUP BY SK_ID_CURR
