-- Non-null and null counts per feature and side of the drift test.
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
), live AS (
    SELECT logged_at, model_version, probability_of_default,
       CAST(json_extract_string(features_json, '$.AMT_INCOME_TOTAL') AS DOUBLE) AS AMT_INCOME_TOTAL,
       CAST(json_extract_string(features_json, '$.AMT_CREDIT') AS DOUBLE) AS AMT_CREDIT,
       CAST(json_extract_string(features_json, '$.AMT_ANNUITY') AS DOUBLE) AS AMT_ANNUITY,
       CAST(json_extract_string(features_json, '$.DAYS_BIRTH') AS BIGINT) AS DAYS_BIRTH,
       CAST(json_extract_string(features_json, '$.DAYS_EMPLOYED') AS BIGINT) AS DAYS_EMPLOYED,
       CAST(json_extract_string(features_json, '$.DAYS_ID_PUBLISH') AS BIGINT) AS DAYS_ID_PUBLISH,
       CAST(json_extract_string(features_json, '$.DAYS_LAST_PHONE_CHANGE') AS BIGINT) AS DAYS_LAST_PHONE_CHANGE,
       CAST(json_extract_string(features_json, '$.CNT_CHILDREN') AS BIGINT) AS CNT_CHILDREN,
       CAST(json_extract_string(features_json, '$.EXT_SOURCE_1') AS DOUBLE) AS EXT_SOURCE_1,
       CAST(json_extract_string(features_json, '$.EXT_SOURCE_2') AS DOUBLE) AS EXT_SOURCE_2,
       CAST(json_extract_string(features_json, '$.EXT_SOURCE_3') AS DOUBLE) AS EXT_SOURCE_3,
       CAST(json_extract_string(features_json, '$.CODE_GENDER') AS VARCHAR) AS CODE_GENDER,
       CAST(json_extract_string(features_json, '$.FLAG_OWN_CAR') AS VARCHAR) AS FLAG_OWN_CAR,
       CAST(json_extract_string(features_json, '$.FLAG_OWN_REALTY') AS VARCHAR) AS FLAG_OWN_REALTY,
       CAST(json_extract_string(features_json, '$.NAME_EDUCATION_TYPE') AS VARCHAR) AS NAME_EDUCATION_TYPE
FROM prediction_log
), keys AS (
    SELECT DISTINCT k AS FEATURE FROM (SELECT unnest(json_keys(features_json)) AS k FROM prediction_log)
), s AS (
    SELECT 'AMT_INCOME_TOTAL' AS FEATURE, 'train' AS SIDE, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS VALUE FROM prepared
    UNION ALL
    SELECT 'AMT_CREDIT' AS FEATURE, 'train' AS SIDE, CAST(AMT_CREDIT AS DOUBLE) AS VALUE FROM prepared
    UNION ALL
    SELECT 'AMT_ANNUITY' AS FEATURE, 'train' AS SIDE, CAST(AMT_ANNUITY AS DOUBLE) AS VALUE FROM prepared
    UNION ALL
    SELECT 'DAYS_BIRTH' AS FEATURE, 'train' AS SIDE, CAST(DAYS_BIRTH AS DOUBLE) AS VALUE FROM prepared
    UNION ALL
    SELECT 'DAYS_EMPLOYED' AS FEATURE, 'train' AS SIDE, CAST(DAYS_EMPLOYED AS DOUBLE) AS VALUE FROM prepared
    UNION ALL
    SELECT 'DAYS_ID_PUBLISH' AS FEATURE, 'train' AS SIDE, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS VALUE FROM prepared
    UNION ALL
    SELECT 'DAYS_LAST_PHONE_CHANGE' AS FEATURE, 'train' AS SIDE, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) AS VALUE FROM prepared
    UNION ALL
    SELECT 'CNT_CHILDREN' AS FEATURE, 'train' AS SIDE, CAST(CNT_CHILDREN AS DOUBLE) AS VALUE FROM prepared
    UNION ALL
    SELECT 'EXT_SOURCE_1' AS FEATURE, 'train' AS SIDE, CAST(EXT_SOURCE_1 AS DOUBLE) AS VALUE FROM prepared
    UNION ALL
    SELECT 'EXT_SOURCE_2' AS FEATURE, 'train' AS SIDE, CAST(EXT_SOURCE_2 AS DOUBLE) AS VALUE FROM prepared
    UNION ALL
    SELECT 'EXT_SOURCE_3' AS FEATURE, 'train' AS SIDE, CAST(EXT_SOURCE_3 AS DOUBLE) AS VALUE FROM prepared
    UNION ALL
    SELECT 'AMT_INCOME_TOTAL' AS FEATURE, 'live' AS SIDE, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS VALUE FROM live
    UNION ALL
    SELECT 'AMT_CREDIT' AS FEATURE, 'live' AS SIDE, CAST(AMT_CREDIT AS DOUBLE) AS VALUE FROM live
    UNION ALL
    SELECT 'AMT_ANNUITY' AS FEATURE, 'live' AS SIDE, CAST(AMT_ANNUITY AS DOUBLE) AS VALUE FROM live
    UNION ALL
    SELECT 'DAYS_BIRTH' AS FEATURE, 'live' AS SIDE, CAST(DAYS_BIRTH AS DOUBLE) AS VALUE FROM live
    UNION ALL
    SELECT 'DAYS_EMPLOYED' AS FEATURE, 'live' AS SIDE, CAST(DAYS_EMPLOYED AS DOUBLE) AS VALUE FROM live
    UNION ALL
    SELECT 'DAYS_ID_PUBLISH' AS FEATURE, 'live' AS SIDE, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS VALUE FROM live
    UNION ALL
    SELECT 'DAYS_LAST_PHONE_CHANGE' AS FEATURE, 'live' AS SIDE, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) AS VALUE FROM live
    UNION ALL
    SELECT 'CNT_CHILDREN' AS FEATURE, 'live' AS SIDE, CAST(CNT_CHILDREN AS DOUBLE) AS VALUE FROM live
    UNION ALL
    SELECT 'EXT_SOURCE_1' AS FEATURE, 'live' AS SIDE, CAST(EXT_SOURCE_1 AS DOUBLE) AS VALUE FROM live
    UNION ALL
    SELECT 'EXT_SOURCE_2' AS FEATURE, 'live' AS SIDE, CAST(EXT_SOURCE_2 AS DOUBLE) AS VALUE FROM live
    UNION ALL
    SELECT 'EXT_SOURCE_3' AS FEATURE, 'live' AS SIDE, CAST(EXT_SOURCE_3 AS DOUBLE) AS VALUE FROM live
)
SELECT FEATURE, SIDE, COUNT(VALUE) AS N_VALUES, COUNT(*) - COUNT(VALUE) AS N_NULL
FROM s
WHERE SIDE = 'train' OR FEATURE IN (SELECT FEATURE FROM keys)
GROUP BY FEATURE, SIDE
