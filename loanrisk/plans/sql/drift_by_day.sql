-- Drift test per UTC day of logged requests; days under 30 rows are insufficient.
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
    SELECT CAST(timezone('UTC', logged_at) AS DATE) AS DAY, logged_at, model_version, probability_of_default,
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
), day_keys AS (
    SELECT DISTINCT CAST(timezone('UTC', logged_at) AS DATE) AS DAY, k AS FEATURE
    FROM (SELECT logged_at, unnest(json_keys(features_json)) AS k FROM prediction_log)
), day_rows AS (
    SELECT DAY, COUNT(*) AS n_rows FROM live GROUP BY DAY
), train_long AS (
    SELECT 'AMT_INCOME_TOTAL' AS FEATURE, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS VALUE FROM prepared
    UNION ALL
    SELECT 'AMT_CREDIT' AS FEATURE, CAST(AMT_CREDIT AS DOUBLE) AS VALUE FROM prepared
    UNION ALL
    SELECT 'AMT_ANNUITY' AS FEATURE, CAST(AMT_ANNUITY AS DOUBLE) AS VALUE FROM prepared
    UNION ALL
    SELECT 'DAYS_BIRTH' AS FEATURE, CAST(DAYS_BIRTH AS DOUBLE) AS VALUE FROM prepared
    UNION ALL
    SELECT 'DAYS_EMPLOYED' AS FEATURE, CAST(DAYS_EMPLOYED AS DOUBLE) AS VALUE FROM prepared
    UNION ALL
    SELECT 'DAYS_ID_PUBLISH' AS FEATURE, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS VALUE FROM prepared
    UNION ALL
    SELECT 'DAYS_LAST_PHONE_CHANGE' AS FEATURE, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) AS VALUE FROM prepared
    UNION ALL
    SELECT 'CNT_CHILDREN' AS FEATURE, CAST(CNT_CHILDREN AS DOUBLE) AS VALUE FROM prepared
    UNION ALL
    SELECT 'EXT_SOURCE_1' AS FEATURE, CAST(EXT_SOURCE_1 AS DOUBLE) AS VALUE FROM prepared
    UNION ALL
    SELECT 'EXT_SOURCE_2' AS FEATURE, CAST(EXT_SOURCE_2 AS DOUBLE) AS VALUE FROM prepared
    UNION ALL
    SELECT 'EXT_SOURCE_3' AS FEATURE, CAST(EXT_SOURCE_3 AS DOUBLE) AS VALUE FROM prepared
), live_long AS (
    SELECT DAY, 'AMT_INCOME_TOTAL' AS FEATURE, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS VALUE FROM live
    UNION ALL
    SELECT DAY, 'AMT_CREDIT' AS FEATURE, CAST(AMT_CREDIT AS DOUBLE) AS VALUE FROM live
    UNION ALL
    SELECT DAY, 'AMT_ANNUITY' AS FEATURE, CAST(AMT_ANNUITY AS DOUBLE) AS VALUE FROM live
    UNION ALL
    SELECT DAY, 'DAYS_BIRTH' AS FEATURE, CAST(DAYS_BIRTH AS DOUBLE) AS VALUE FROM live
    UNION ALL
    SELECT DAY, 'DAYS_EMPLOYED' AS FEATURE, CAST(DAYS_EMPLOYED AS DOUBLE) AS VALUE FROM live
    UNION ALL
    SELECT DAY, 'DAYS_ID_PUBLISH' AS FEATURE, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS VALUE FROM live
    UNION ALL
    SELECT DAY, 'DAYS_LAST_PHONE_CHANGE' AS FEATURE, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) AS VALUE FROM live
    UNION ALL
    SELECT DAY, 'CNT_CHILDREN' AS FEATURE, CAST(CNT_CHILDREN AS DOUBLE) AS VALUE FROM live
    UNION ALL
    SELECT DAY, 'EXT_SOURCE_1' AS FEATURE, CAST(EXT_SOURCE_1 AS DOUBLE) AS VALUE FROM live
    UNION ALL
    SELECT DAY, 'EXT_SOURCE_2' AS FEATURE, CAST(EXT_SOURCE_2 AS DOUBLE) AS VALUE FROM live
    UNION ALL
    SELECT DAY, 'EXT_SOURCE_3' AS FEATURE, CAST(EXT_SOURCE_3 AS DOUBLE) AS VALUE FROM live
), both_sides AS (
    SELECT d.DAY, t.FEATURE, t.VALUE, 1 AS a, 0 AS b FROM train_long t JOIN day_keys d ON t.FEATURE = d.FEATURE
    UNION ALL
    SELECT l.DAY, l.FEATURE, l.VALUE, 0, 1 FROM live_long l
), c AS (
    SELECT DAY, FEATURE, VALUE, SUM(a) AS a, SUM(b) AS b FROM both_sides WHERE VALUE IS NOT NULL GROUP BY DAY, FEATURE, VALUE
), w AS (
    SELECT *, SUM(a) OVER (PARTITION BY DAY, FEATURE ORDER BY VALUE) AS ca, SUM(b) OVER (PARTITION BY DAY, FEATURE ORDER BY VALUE) AS cb,
           SUM(a) OVER (PARTITION BY DAY, FEATURE) AS na, SUM(b) OVER (PARTITION BY DAY, FEATURE) AS nb
    FROM c
), ks AS (
    SELECT DAY, FEATURE, MAX(ABS(ca / na - cb / nb)) AS KS FROM w GROUP BY DAY, FEATURE
), counts AS (
    SELECT k.DAY, k.FEATURE, (SELECT COUNT(t.VALUE) FROM train_long t WHERE t.FEATURE = k.FEATURE) AS N_TRAIN,
           (SELECT COUNT(l.VALUE) FROM live_long l WHERE l.FEATURE = k.FEATURE AND l.DAY = k.DAY) AS N_LIVE
    FROM day_keys k WHERE k.FEATURE IN ('AMT_INCOME_TOTAL', 'AMT_CREDIT', 'AMT_ANNUITY', 'DAYS_BIRTH', 'DAYS_EMPLOYED', 'DAYS_ID_PUBLISH', 'DAYS_LAST_PHONE_CHANGE', 'CNT_CHILDREN', 'EXT_SOURCE_1', 'EXT_SOURCE_2', 'EXT_SOURCE_3')
), lam AS (
    SELECT c.*, r.n_rows, CASE WHEN r.n_rows >= 30 THEN ks.KS END AS KS_STATISTIC,
           (sqrt(c.N_TRAIN * c.N_LIVE / (c.N_TRAIN + c.N_LIVE)) + 0.12 + 0.11 / sqrt(c.N_TRAIN * c.N_LIVE / (c.N_TRAIN + c.N_LIVE)))
           * ks.KS AS L
    FROM counts c JOIN day_rows r ON c.DAY = r.DAY LEFT JOIN ks ON ks.DAY = c.DAY AND ks.FEATURE = c.FEATURE
), pv AS (
    SELECT DAY, FEATURE, N_TRAIN, N_LIVE, KS_STATISTIC, n_rows,
           CASE WHEN KS_STATISTIC IS NULL THEN NULL WHEN L < 0.2 THEN 1.0
                ELSE LEAST(GREATEST(2 * SUM(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * L * L)), 0.0), 1.0) END AS P_VALUE
    FROM lam, range(1, 101) t(k) GROUP BY DAY, FEATURE, N_TRAIN, N_LIVE, KS_STATISTIC, n_rows, L
)
SELECT DAY, FEATURE, N_TRAIN, N_LIVE, KS_STATISTIC, P_VALUE,
       CASE WHEN n_rows < 30 THEN 'insufficient_data' WHEN P_VALUE < 0.05 THEN 'DRIFT DETECTED' ELSE 'ok' END AS STATUS
FROM pv
