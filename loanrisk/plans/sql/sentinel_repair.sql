-- Employment sentinel flagged and turned into a missing value.
SELECT SK_ID_CURR,
       CAST(CASE WHEN isnan(DAYS_EMPLOYED) OR DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DOUBLE) AS DAYS_EMPLOYED,
       CAST(CASE WHEN DAYS_EMPLOYED = 365243 THEN 1 ELSE 0 END AS INTEGER) AS DAYS_EMPLOYED_ANOM
FROM application_train
