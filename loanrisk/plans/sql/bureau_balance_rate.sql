-- Share of delinquent months (STATUS '1'..'5', exact) per bureau credit.
SELECT SK_ID_BUREAU,
       AVG(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN 1 ELSE 0 END) AS BUREAU_BALANCE_DPD_RATE
FROM bureau_balance
WHERE SK_ID_BUREAU IS NOT NULL
GROUP BY SK_ID_BUREAU
