-- Eight bureau roll-up features per applicant, with the per-credit delinquency rate.
WITH rates AS (
    SELECT SK_ID_BUREAU,
           AVG(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN 1 ELSE 0 END) AS rate
    FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL GROUP BY SK_ID_BUREAU
), b AS (
    SELECT b.SK_ID_CURR, b.SK_ID_BUREAU, b.CREDIT_ACTIVE,
           CASE WHEN isnan(b.DAYS_CREDIT) THEN NULL ELSE b.DAYS_CREDIT END AS DAYS_CREDIT,
           CASE WHEN isnan(b.CREDIT_DAY_OVERDUE) THEN NULL ELSE b.CREDIT_DAY_OVERDUE END AS CREDIT_DAY_OVERDUE,
           CASE WHEN isnan(b.AMT_CREDIT_SUM) THEN NULL ELSE b.AMT_CREDIT_SUM END AS AMT_CREDIT_SUM,
           CASE WHEN isnan(b.AMT_CREDIT_SUM_DEBT) THEN NULL ELSE b.AMT_CREDIT_SUM_DEBT END AS AMT_CREDIT_SUM_DEBT,
           CASE WHEN isnan(b.AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE b.AMT_CREDIT_SUM_OVERDUE END AS AMT_CREDIT_SUM_OVERDUE,
           r.rate
    FROM bureau b LEFT JOIN rates r ON b.SK_ID_BUREAU = r.SK_ID_BUREAU
    WHERE b.SK_ID_CURR IS NOT NULL
)
SELECT SK_ID_CURR,
       COUNT(SK_ID_BUREAU) AS BUREAU_COUNT,
       CAST(SUM(CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1 ELSE 0 END) AS BIGINT) AS BUREAU_ACTIVE_COUNT,
       AVG(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MEAN,
       AVG(AMT_CREDIT_SUM) AS BUREAU_CREDIT_SUM_MEAN,
       AVG(AMT_CREDIT_SUM_DEBT) AS BUREAU_CREDIT_SUM_DEBT_MEAN,
       MAX(CREDIT_DAY_OVERDUE) AS BUREAU_CREDIT_DAY_OVERDUE_MAX,
       AVG(AMT_CREDIT_SUM_OVERDUE) AS BUREAU_CREDIT_SUM_OVERDUE_MEAN,
       AVG(rate) AS BUREAU_BALANCE_DPD_RATE_MEAN
FROM b
GROUP BY SK_ID_CURR
