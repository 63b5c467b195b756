-- Four roll-up features of monthly card balances per applicant; utilisation is a mean of ratios.
WITH c AS (
    SELECT SK_ID_CURR, SK_ID_PREV,
           CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END AS balance,
           CASE WHEN isnan(AMT_CREDIT_LIMIT_ACTUAL) THEN NULL ELSE AMT_CREDIT_LIMIT_ACTUAL END AS credit_limit,
           CASE WHEN isnan(SK_DPD) THEN NULL ELSE SK_DPD END AS dpd
    FROM credit_card_balance
    WHERE SK_ID_CURR IS NOT NULL
)
SELECT SK_ID_CURR,
       COUNT(SK_ID_PREV) AS CC_COUNT,
       AVG(balance) AS CC_BALANCE_MEAN,
       AVG(CASE WHEN credit_limit = 0 THEN NULL ELSE balance / credit_limit END) AS CC_UTILIZATION_MEAN,
       AVG(dpd) AS CC_DPD_MEAN
FROM c
GROUP BY SK_ID_CURR
