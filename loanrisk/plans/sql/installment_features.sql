-- Late-payment rate and mean payment difference of instalments per applicant.
WITH i AS (
    SELECT SK_ID_CURR, SK_ID_PREV,
           CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END AS due,
           CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS paid,
           CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS owed,
           CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS amount
    FROM installments_payments
    WHERE SK_ID_CURR IS NOT NULL
)
SELECT SK_ID_CURR,
       COUNT(SK_ID_PREV) AS INSTALLMENTS_COUNT,
       AVG(CASE WHEN paid > due THEN 1 ELSE 0 END) AS INSTALLMENTS_LATE_RATE,
       AVG(amount - owed) AS INSTALLMENTS_PAYMENT_DIFF_MEAN
FROM i
GROUP BY SK_ID_CURR
