-- Prepared applications joined with their store features; flags never null.
WITH repaired AS (
    SELECT SK_ID_CURR, TARGET,
           CAST(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS DOUBLE) AS AMT_INCOME_TOTAL,
           CAST(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS DOUBLE) AS AMT_CREDIT,
           CAST(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS DOUBLE) AS AMT_ANNUITY,
           CAST(CASE WHEN isnan(DAYS_BIRTH) THEN NULL ELSE DAYS_BIRTH END AS DOUBLE) AS DAYS_BIRTH,
           CAST(CASE WHEN isnan(DAYS_EMPLOYED) OR DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DOUBLE) AS DAYS_EMPLOYED,
           CAST(CASE WHEN isnan(DAYS_ID_PUBLISH) THEN NULL ELSE DAYS_ID_PUBLISH END AS DOUBLE) AS DAYS_ID_PUBLISH,
           CAST(CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS DOUBLE) AS DAYS_LAST_PHONE_CHANGE,
           CAST(CASE WHEN isnan(CNT_CHILDREN) THEN NULL ELSE CNT_CHILDREN END AS DOUBLE) AS CNT_CHILDREN,
           CAST(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS DOUBLE) AS EXT_SOURCE_1,
           CAST(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS DOUBLE) AS EXT_SOURCE_2,
           CAST(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS DOUBLE) AS EXT_SOURCE_3,
           CODE_GENDER,
           FLAG_OWN_CAR,
           FLAG_OWN_REALTY,
           NAME_EDUCATION_TYPE,
           CASE WHEN DAYS_EMPLOYED = 365243 THEN 1 ELSE 0 END AS DAYS_EMPLOYED_ANOM
    FROM application_train
),
medians AS (
    SELECT 'AMT_INCOME_TOTAL' AS FEATURE, MEDIAN(AMT_INCOME_TOTAL) AS MEDIAN, COUNT(AMT_INCOME_TOTAL) AS N_VALUES FROM repaired
    UNION ALL
    SELECT 'AMT_CREDIT' AS FEATURE, MEDIAN(AMT_CREDIT) AS MEDIAN, COUNT(AMT_CREDIT) AS N_VALUES FROM repaired
    UNION ALL
    SELECT 'AMT_ANNUITY' AS FEATURE, MEDIAN(AMT_ANNUITY) AS MEDIAN, COUNT(AMT_ANNUITY) AS N_VALUES FROM repaired
    UNION ALL
    SELECT 'DAYS_BIRTH' AS FEATURE, MEDIAN(DAYS_BIRTH) AS MEDIAN, COUNT(DAYS_BIRTH) AS N_VALUES FROM repaired
    UNION ALL
    SELECT 'DAYS_EMPLOYED' AS FEATURE, MEDIAN(DAYS_EMPLOYED) AS MEDIAN, COUNT(DAYS_EMPLOYED) AS N_VALUES FROM repaired
    UNION ALL
    SELECT 'DAYS_ID_PUBLISH' AS FEATURE, MEDIAN(DAYS_ID_PUBLISH) AS MEDIAN, COUNT(DAYS_ID_PUBLISH) AS N_VALUES FROM repaired
    UNION ALL
    SELECT 'DAYS_LAST_PHONE_CHANGE' AS FEATURE, MEDIAN(DAYS_LAST_PHONE_CHANGE) AS MEDIAN, COUNT(DAYS_LAST_PHONE_CHANGE) AS N_VALUES FROM repaired
    UNION ALL
    SELECT 'CNT_CHILDREN' AS FEATURE, MEDIAN(CNT_CHILDREN) AS MEDIAN, COUNT(CNT_CHILDREN) AS N_VALUES FROM repaired
    UNION ALL
    SELECT 'EXT_SOURCE_1' AS FEATURE, MEDIAN(EXT_SOURCE_1) AS MEDIAN, COUNT(EXT_SOURCE_1) AS N_VALUES FROM repaired
    UNION ALL
    SELECT 'EXT_SOURCE_2' AS FEATURE, MEDIAN(EXT_SOURCE_2) AS MEDIAN, COUNT(EXT_SOURCE_2) AS N_VALUES FROM repaired
    UNION ALL
    SELECT 'EXT_SOURCE_3' AS FEATURE, MEDIAN(EXT_SOURCE_3) AS MEDIAN, COUNT(EXT_SOURCE_3) AS N_VALUES FROM repaired
),
prepared AS (
    SELECT SK_ID_CURR, TARGET,
           COALESCE(AMT_INCOME_TOTAL, (SELECT MEDIAN FROM medians WHERE FEATURE = 'AMT_INCOME_TOTAL')) AS AMT_INCOME_TOTAL,
           COALESCE(AMT_CREDIT, (SELECT MEDIAN FROM medians WHERE FEATURE = 'AMT_CREDIT')) AS AMT_CREDIT,
           COALESCE(AMT_ANNUITY, (SELECT MEDIAN FROM medians WHERE FEATURE = 'AMT_ANNUITY')) AS AMT_ANNUITY,
           COALESCE(DAYS_BIRTH, (SELECT MEDIAN FROM medians WHERE FEATURE = 'DAYS_BIRTH')) AS DAYS_BIRTH,
           COALESCE(DAYS_EMPLOYED, (SELECT MEDIAN FROM medians WHERE FEATURE = 'DAYS_EMPLOYED')) AS DAYS_EMPLOYED,
           COALESCE(DAYS_ID_PUBLISH, (SELECT MEDIAN FROM medians WHERE FEATURE = 'DAYS_ID_PUBLISH')) AS DAYS_ID_PUBLISH,
           COALESCE(DAYS_LAST_PHONE_CHANGE, (SELECT MEDIAN FROM medians WHERE FEATURE = 'DAYS_LAST_PHONE_CHANGE')) AS DAYS_LAST_PHONE_CHANGE,
           COALESCE(CNT_CHILDREN, (SELECT MEDIAN FROM medians WHERE FEATURE = 'CNT_CHILDREN')) AS CNT_CHILDREN,
           COALESCE(EXT_SOURCE_1, (SELECT MEDIAN FROM medians WHERE FEATURE = 'EXT_SOURCE_1')) AS EXT_SOURCE_1,
           COALESCE(EXT_SOURCE_2, (SELECT MEDIAN FROM medians WHERE FEATURE = 'EXT_SOURCE_2')) AS EXT_SOURCE_2,
           COALESCE(EXT_SOURCE_3, (SELECT MEDIAN FROM medians WHERE FEATURE = 'EXT_SOURCE_3')) AS EXT_SOURCE_3,
           COALESCE(CAST(CODE_GENDER AS VARCHAR), 'Unknown') AS CODE_GENDER,
           COALESCE(CAST(FLAG_OWN_CAR AS VARCHAR), 'Unknown') AS FLAG_OWN_CAR,
           COALESCE(CAST(FLAG_OWN_REALTY AS VARCHAR), 'Unknown') AS FLAG_OWN_REALTY,
           COALESCE(CAST(NAME_EDUCATION_TYPE AS VARCHAR), 'Unknown') AS NAME_EDUCATION_TYPE,
           CAST(DAYS_EMPLOYED_ANOM AS INTEGER) AS DAYS_EMPLOYED_ANOM
    FROM repaired
),
rates AS (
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
), store AS (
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

)
SELECT p.*, s.BUREAU_COUNT, s.BUREAU_ACTIVE_COUNT, s.BUREAU_DAYS_CREDIT_MEAN, s.BUREAU_CREDIT_SUM_MEAN, s.BUREAU_CREDIT_SUM_DEBT_MEAN, s.BUREAU_CREDIT_DAY_OVERDUE_MAX, s.BUREAU_CREDIT_SUM_OVERDUE_MEAN, s.BUREAU_BALANCE_DPD_RATE_MEAN, s.PREV_APP_COUNT, s.PREV_APP_APPROVED_RATE, s.PREV_APP_REFUSED_RATE, s.PREV_APP_AMT_CREDIT_MEAN, s.PREV_APP_AMT_ANNUITY_MEAN, s.PREV_APP_DAYS_DECISION_MEAN, s.POS_CASH_COUNT, s.POS_CASH_DPD_MEAN, s.POS_CASH_DPD_DEF_MEAN, s.INSTALLMENTS_COUNT, s.INSTALLMENTS_LATE_RATE, s.INSTALLMENTS_PAYMENT_DIFF_MEAN, s.CC_COUNT, s.CC_BALANCE_MEAN, s.CC_UTILIZATION_MEAN, s.CC_DPD_MEAN,
       CAST(COALESCE(s.HAS_BUREAU_HISTORY, 0) AS INTEGER) AS HAS_BUREAU_HISTORY,
       CAST(COALESCE(s.HAS_PREVIOUS_APPLICATION, 0) AS INTEGER) AS HAS_PREVIOUS_APPLICATION
FROM prepared p LEFT JOIN store s ON p.SK_ID_CURR = s.SK_ID_CURR
