-- ROC AUC (ties half) and KS of each external score, as risk 1 - value, against default.
WITH s AS (
    SELECT 'EXT_SOURCE_1' AS FEATURE, TARGET, 1 - EXT_SOURCE_1 AS score FROM application_train WHERE EXT_SOURCE_1 IS NOT NULL AND NOT isnan(EXT_SOURCE_1)
    UNION ALL
    SELECT 'EXT_SOURCE_2' AS FEATURE, TARGET, 1 - EXT_SOURCE_2 AS score FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2)
    UNION ALL
    SELECT 'EXT_SOURCE_3' AS FEATURE, TARGET, 1 - EXT_SOURCE_3 AS score FROM application_train WHERE EXT_SOURCE_3 IS NOT NULL AND NOT isnan(EXT_SOURCE_3)
), c AS (
    SELECT FEATURE, score, SUM(CASE WHEN TARGET = 1 THEN 1 ELSE 0 END) AS pos,
           SUM(CASE WHEN TARGET = 0 THEN 1 ELSE 0 END) AS neg
    FROM s GROUP BY FEATURE, score
), w AS (
    SELECT *, SUM(pos) OVER (PARTITION BY FEATURE ORDER BY score) AS cpos,
           SUM(neg) OVER (PARTITION BY FEATURE ORDER BY score) AS cneg,
           SUM(pos) OVER (PARTITION BY FEATURE) AS p, SUM(neg) OVER (PARTITION BY FEATURE) AS n
    FROM c
)
SELECT FEATURE, CAST(MAX(p) AS BIGINT) AS N_POS, CAST(MAX(n) AS BIGINT) AS N_NEG,
       SUM(pos * (cneg - neg + neg / 2.0)) / (MAX(p) * MAX(n)) AS AUC,
       MAX(ABS(cpos / p - cneg / n)) AS KS
FROM w GROUP BY FEATURE
