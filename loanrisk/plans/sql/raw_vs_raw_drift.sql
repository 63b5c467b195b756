-- KS drift of logged requests against the raw, uncleaned applications.
WITH raw_train AS (
    SELECT CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL,
           CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT,
           CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY,
           CASE WHEN isnan(DAYS_BIRTH) THEN NULL ELSE DAYS_BIRTH END AS DAYS_BIRTH,
           CASE WHEN isnan(DAYS_EMPLOYED) THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED,
           CASE WHEN isnan(DAYS_ID_PUBLISH) THEN NULL ELSE DAYS_ID_PUBLISH END AS DAYS_ID_PUBLISH,
           CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS DAYS_LAST_PHONE_CHANGE,
           CASE WHEN isnan(CNT_CHILDREN) THEN NULL ELSE CNT_CHILDREN END AS CNT_CHILDREN,
           CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS EXT_SOURCE_1,
           CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS EXT_SOURCE_2,
           CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS EXT_SOURCE_3
    FROM application_train
)
, live AS (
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
), both_sides AS (
    SELECT 'AMT_INCOME_TOTAL' AS FEATURE, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS VALUE, 'l' AS side FROM live
    UNION ALL
    SELECT 'AMT_CREDIT' AS FEATURE, CAST(AMT_CREDIT AS DOUBLE) AS VALUE, 'l' AS side FROM live
    UNION ALL
    SELECT 'AMT_ANNUITY' AS FEATURE, CAST(AMT_ANNUITY AS DOUBLE) AS VALUE, 'l' AS side FROM live
    UNION ALL
    SELECT 'DAYS_BIRTH' AS FEATURE, CAST(DAYS_BIRTH AS DOUBLE) AS VALUE, 'l' AS side FROM live
    UNION ALL
    SELECT 'DAYS_EMPLOYED' AS FEATURE, CAST(DAYS_EMPLOYED AS DOUBLE) AS VALUE, 'l' AS side FROM live
    UNION ALL
    SELECT 'DAYS_ID_PUBLISH' AS FEATURE, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS VALUE, 'l' AS side FROM live
    UNION ALL
    SELECT 'DAYS_LAST_PHONE_CHANGE' AS FEATURE, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) AS VALUE, 'l' AS side FROM live
    UNION ALL
    SELECT 'CNT_CHILDREN' AS FEATURE, CAST(CNT_CHILDREN AS DOUBLE) AS VALUE, 'l' AS side FROM live
    UNION ALL
    SELECT 'EXT_SOURCE_1' AS FEATURE, CAST(EXT_SOURCE_1 AS DOUBLE) AS VALUE, 'l' AS side FROM live
    UNION ALL
    SELECT 'EXT_SOURCE_2' AS FEATURE, CAST(EXT_SOURCE_2 AS DOUBLE) AS VALUE, 'l' AS side FROM live
    UNION ALL
    SELECT 'EXT_SOURCE_3' AS FEATURE, CAST(EXT_SOURCE_3 AS DOUBLE) AS VALUE, 'l' AS side FROM live
    UNION ALL
    SELECT 'AMT_INCOME_TOTAL' AS FEATURE, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS VALUE, 't' AS side FROM raw_train
    UNION ALL
    SELECT 'AMT_CREDIT' AS FEATURE, CAST(AMT_CREDIT AS DOUBLE) AS VALUE, 't' AS side FROM raw_train
    UNION ALL
    SELECT 'AMT_ANNUITY' AS FEATURE, CAST(AMT_ANNUITY AS DOUBLE) AS VALUE, 't' AS side FROM raw_train
    UNION ALL
    SELECT 'DAYS_BIRTH' AS FEATURE, CAST(DAYS_BIRTH AS DOUBLE) AS VALUE, 't' AS side FROM raw_train
    UNION ALL
    SELECT 'DAYS_EMPLOYED' AS FEATURE, CAST(DAYS_EMPLOYED AS DOUBLE) AS VALUE, 't' AS side FROM raw_train
    UNION ALL
    SELECT 'DAYS_ID_PUBLISH' AS FEATURE, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS VALUE, 't' AS side FROM raw_train
    UNION ALL
    SELECT 'DAYS_LAST_PHONE_CHANGE' AS FEATURE, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) AS VALUE, 't' AS side FROM raw_train
    UNION ALL
    SELECT 'CNT_CHILDREN' AS FEATURE, CAST(CNT_CHILDREN AS DOUBLE) AS VALUE, 't' AS side FROM raw_train
    UNION ALL
    SELECT 'EXT_SOURCE_1' AS FEATURE, CAST(EXT_SOURCE_1 AS DOUBLE) AS VALUE, 't' AS side FROM raw_train
    UNION ALL
    SELECT 'EXT_SOURCE_2' AS FEATURE, CAST(EXT_SOURCE_2 AS DOUBLE) AS VALUE, 't' AS side FROM raw_train
    UNION ALL
    SELECT 'EXT_SOURCE_3' AS FEATURE, CAST(EXT_SOURCE_3 AS DOUBLE) AS VALUE, 't' AS side FROM raw_train
), c AS (
    SELECT FEATURE, VALUE, SUM(CASE WHEN side = 't' THEN 1 ELSE 0 END) AS a, SUM(CASE WHEN side = 'l' THEN 1 ELSE 0 END) AS b
    FROM both_sides WHERE VALUE IS NOT NULL GROUP BY FEATURE, VALUE
), w AS (
    SELECT *, SUM(a) OVER (PARTITION BY FEATURE ORDER BY VALUE) AS ca, SUM(b) OVER (PARTITION BY FEATURE ORDER BY VALUE) AS cb,
           SUM(a) OVER (PARTITION BY FEATURE) AS na, SUM(b) OVER (PARTITION BY FEATURE) AS nb
    FROM c
), ks AS (
    SELECT FEATURE, CAST(MAX(na) AS BIGINT) AS N_TRAIN, CAST(MAX(nb) AS BIGINT) AS N_LIVE, MAX(ABS(ca / na - cb / nb)) AS KS_STATISTIC
    FROM w GROUP BY FEATURE
), lam AS (
    SELECT *, (sqrt(N_TRAIN * N_LIVE / (N_TRAIN + N_LIVE)) + 0.12 + 0.11 / sqrt(N_TRAIN * N_LIVE / (N_TRAIN + N_LIVE))) * KS_STATISTIC AS L
    FROM ks WHERE FEATURE IN (SELECT FEATURE FROM keys) AND (SELECT COUNT(*) FROM prediction_log) >= 30
), pv AS (
    SELECT FEATURE, N_TRAIN, N_LIVE, KS_STATISTIC,
           CASE WHEN L < 0.2 THEN 1.0 ELSE LEAST(GREATEST(2 * SUM(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * L * L)), 0.0), 1.0) END AS P_VALUE
    FROM lam, range(1, 101) t(k) GROUP BY FEATURE, N_TRAIN, N_LIVE, KS_STATISTIC, L
)
SELECT FEATURE, N_TRAIN, N_LIVE, KS_STATISTIC, P_VALUE, CASE WHEN P_VALUE < 0.05 THEN 'DRIFT DETECTED' ELSE 'ok' END AS STATUS FROM pv
