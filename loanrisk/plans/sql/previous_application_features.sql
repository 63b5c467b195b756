-- Six roll-up features of earlier applications per applicant.
SELECT SK_ID_CURR,
       COUNT(SK_ID_PREV) AS PREV_APP_COUNT,
       AVG(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1 ELSE 0 END) AS PREV_APP_APPROVED_RATE,
       AVG(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN 1 ELSE 0 END) AS PREV_APP_REFUSED_RATE,
       AVG(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS PREV_APP_AMT_CREDIT_MEAN,
       AVG(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS PREV_APP_AMT_ANNUITY_MEAN,
       AVG(CASE WHEN isnan(DAYS_DECISION) THEN NULL ELSE DAYS_DECISION END) AS PREV_APP_DAYS_DECISION_MEAN
FROM previous_application
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
