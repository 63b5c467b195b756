-- The feature store: five history roll-ups full-outer-joined on the applicant, plus cold-start flags.
WITH rates AS (
    SELECT SK_ID_BUREAU,
           AVG(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN 1 ELSE 0 END) AS rate
    FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL GROUP BY SK_ID_BUREAU
), bureau_agg AS (
    SELECT b.SK_ID_CURR,
           COUNT(b.SK_ID_BUREAU) AS BUREAU_COUNT,
           CAST(SUM(CASE WHEN b.CREDIT_ACTIVE = 'Active' THEN 1 ELSE 0 END) AS BIGINT) AS BUREAU_ACTIVE_COUNT,
           AVG(CASE WHEN isnan(b.DAYS_CREDIT) THEN NULL ELSE b.DAYS_CREDIT END) AS BUREAU_DAYS_CREDIT_MEAN,
           AVG(CASE WHEN isnan(b.AMT_CREDIT_SUM) THEN NULL ELSE b.AMT_CREDIT_SUM END) AS BUREAU_CREDIT_SUM_MEAN,
           AVG(CASE WHEN isnan(b.AMT_CREDIT_SUM_DEBT) THEN NULL ELSE b.AMT_CREDIT_SUM_DEBT END) AS BUREAU_CREDIT_SUM_DEBT_MEAN,
           MAX(CASE WHEN isnan(b.CREDIT_DAY_OVERDUE) THEN NULL ELSE b.CREDIT_DAY_OVERDUE END) AS BUREAU_CREDIT_DAY_OVERDUE_MAX,
           AVG(CASE WHEN isnan(b.AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE b.AMT_CREDIT_SUM_OVERDUE END) AS BUREAU_CREDIT_SUM_OVERDUE_MEAN,
           AVG(r.rate) AS BUREAU_BALANCE_DPD_RATE_MEAN
    FROM bureau b LEFT JOIN rates r ON b.SK_ID_BUREAU = r.SK_ID_BUREAU
    WHERE b.SK_ID_CURR IS NOT NULL
    GROUP BY b.SK_ID_CURR
), prev_agg AS (
    SELECT SK_ID_CURR,
           COUNT(SK_ID_PREV) AS PREV_APP_COUNT,
           AVG(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1 ELSE 0 END) AS PREV_APP_APPROVED_RATE,
           AVG(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN 1 ELSE 0 END) AS PREV_APP_REFUSED_RATE,
           AVG(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS PREV_APP_AMT_CREDIT_MEAN,
           AVG(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS PREV_APP_AMT_ANNUITY_MEAN,
           AVG(CASE WHEN isnan(DAYS_DECISION) THEN NULL ELSE DAYS_DECISION END) AS PREV_APP_DAYS_DECISION_MEAN
    FROM previous_application WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
), pos_agg AS (
    SELECT SK_ID_CURR,
           COUNT(SK_ID_PREV) AS POS_CASH_COUNT,
           AVG(CASE WHEN isnan(SK_DPD) THEN NULL ELSE SK_DPD END) AS POS_CASH_DPD_MEAN,
           AVG(CASE WHEN isnan(SK_DPD_DEF) THEN NULL ELSE SK_DPD_DEF END) AS POS_CASH_DPD_DEF_MEAN
    FROM pos_cash_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
), inst_agg AS (
    SELECT SK_ID_CURR,
           COUNT(SK_ID_PREV) AS INSTALLMENTS_COUNT,
           AVG(CASE WHEN CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END
                         > CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END THEN 1 ELSE 0 END)
               AS INSTALLMENTS_LATE_RATE,
           AVG(CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END
               - CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END) AS INSTALLMENTS_PAYMENT_DIFF_MEAN
    FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
), cc_agg AS (
    SELECT SK_ID_CURR,
           COUNT(SK_ID_PREV) AS CC_COUNT,
           AVG(CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END) AS CC_BALANCE_MEAN,
           AVG(CASE WHEN isnan(AMT_CREDIT_LIMIT_ACTUAL) OR AMT_CREDIT_LIMIT_ACTUAL = 0 OR isnan(AMT_BALANCE) THEN NULL
                    ELSE AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL END) AS CC_UTILIZATION_MEAN,
           AVG(CASE WHEN isnan(SK_DPD) THEN NULL ELSE SK_DPD END) AS CC_DPD_MEAN
    FROM credit_card_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
)
SELECT SK_ID_CURR,
       BUREAU_COUNT, BUREAU_ACTIVE_COUNT, BUREAU_DAYS_CREDIT_MEAN, BUREAU_CREDIT_SUM_MEAN, BUREAU_CREDIT_SUM_DEBT_MEAN,
       BUREAU_CREDIT_DAY_OVERDUE_MAX, BUREAU_CREDIT_SUM_OVERDUE_MEAN, BUREAU_BALANCE_DPD_RATE_MEAN,
       PREV_APP_COUNT, PREV_APP_APPROVED_RATE, PREV_APP_REFUSED_RATE, PREV_APP_AMT_CREDIT_MEAN,
       PREV_APP_AMT_ANNUITY_MEAN, PREV_APP_DAYS_DECISION_MEAN,
       POS_CASH_COUNT, POS_CASH_DPD_MEAN, POS_CASH_DPD_DEF_MEAN,
       INSTALLMENTS_COUNT, INSTALLMENTS_LATE_RATE, INSTALLMENTS_PAYMENT_DIFF_MEAN,
       CC_COUNT, CC_BALANCE_MEAN, CC_UTILIZATION_MEAN, CC_DPD_MEAN,
       CASE WHEN BUREAU_COUNT IS NOT NULL THEN 1 ELSE 0 END AS HAS_BUREAU_HISTORY,
       CASE WHEN PREV_APP_COUNT IS NOT NULL THEN 1 ELSE 0 END AS HAS_PREVIOUS_APPLICATION
FROM bureau_agg
FULL OUTER JOIN prev_agg USING (SK_ID_CURR)
FULL OUTER JOIN pos_agg USING (SK_ID_CURR)
FULL OUTER JOIN inst_agg USING (SK_ID_CURR)
FULL OUTER JOIN cc_agg USING (SK_ID_CURR)
