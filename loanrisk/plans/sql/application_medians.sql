-- Exact median and value count of each numeric feature after the sentinel repair.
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
)
SELECT FEATURE, CAST(MEDIAN AS DOUBLE) AS MEDIAN, N_VALUES FROM medians
