-- Three roll-up features of monthly point-of-sale and cash balances per applicant.
SELECT SK_ID_CURR,
       COUNT(SK_ID_PREV) AS POS_CASH_COUNT,
       AVG(CASE WHEN isnan(SK_DPD) THEN NULL ELSE SK_DPD END) AS POS_CASH_DPD_MEAN,
       AVG(CASE WHEN isnan(SK_DPD_DEF) THEN NULL ELSE SK_DPD_DEF END) AS POS_CASH_DPD_DEF_MEAN
FROM pos_cash_balance
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
