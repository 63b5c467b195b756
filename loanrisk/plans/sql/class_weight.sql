-- Training-part class counts from the split's largest-remainder quotas, and their ratio.
WITH sizes AS (
    SELECT COUNT(*) AS n, SUM(CASE WHEN TARGET = 1 THEN 1 ELSE 0 END) AS n1,
           SUM(CASE WHEN TARGET = 0 THEN 1 ELSE 0 END) AS n0 FROM application_train
), q AS (
    SELECT *, CAST(ceil(n / 5.0) AS BIGINT) AS v FROM sizes
), f AS (
    SELECT *, floor(v * n0 / n) AS q0, floor(v * n1 / n) AS q1, v * n0 / n - floor(v * n0 / n) AS r0,
           v * n1 / n - floor(v * n1 / n) AS r1 FROM q
), quota AS (
    SELECT n0, n1, q0 + CASE WHEN v - q0 - q1 > 0 AND r0 > r1 THEN 1 ELSE 0 END AS vq0,
           q1 + CASE WHEN v - q0 - q1 > 0 AND r1 >= r0 THEN 1 ELSE 0 END AS vq1 FROM f
)
SELECT CAST(n0 - vq0 AS BIGINT) AS N_NEG, CAST(n1 - vq1 AS BIGINT) AS N_POS, (n0 - vq0) / (n1 - vq1) AS POS_WEIGHT FROM quota
