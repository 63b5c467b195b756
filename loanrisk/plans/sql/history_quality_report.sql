-- Rows, exact repeats, null applicant keys and orphans of each raw table.
SELECT 'application_train' AS TABLE_NAME, (SELECT COUNT(*) FROM application_train) AS N_ROWS,
           (SELECT COUNT(*) FROM application_train) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM application_train)) AS N_REPEATED,
           (SELECT COUNT(*) FROM application_train WHERE SK_ID_CURR IS NULL) AS N_NULL_CURR,
           CAST(NULL AS BIGINT) AS N_ORPHANS
    UNION ALL
    SELECT 'bureau' AS TABLE_NAME, (SELECT COUNT(*) FROM bureau) AS N_ROWS,
           (SELECT COUNT(*) FROM bureau) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bureau)) AS N_REPEATED,
           (SELECT COUNT(*) FROM bureau WHERE SK_ID_CURR IS NULL) AS N_NULL_CURR,
           CAST(NULL AS BIGINT) AS N_ORPHANS
    UNION ALL
    SELECT 'bureau_balance' AS TABLE_NAME, (SELECT COUNT(*) FROM bureau_balance) AS N_ROWS,
           (SELECT COUNT(*) FROM bureau_balance) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bureau_balance)) AS N_REPEATED,
           CAST(NULL AS BIGINT) AS N_NULL_CURR,
           (SELECT COUNT(*) FROM bureau_balance c WHERE c.SK_ID_BUREAU IS NULL OR NOT EXISTS (SELECT 1 FROM bureau p WHERE p.SK_ID_BUREAU = c.SK_ID_BUREAU)) AS N_ORPHANS
    UNION ALL
    SELECT 'previous_application' AS TABLE_NAME, (SELECT COUNT(*) FROM previous_application) AS N_ROWS,
           (SELECT COUNT(*) FROM previous_application) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM previous_application)) AS N_REPEATED,
           (SELECT COUNT(*) FROM previous_application WHERE SK_ID_CURR IS NULL) AS N_NULL_CURR,
           CAST(NULL AS BIGINT) AS N_ORPHANS
    UNION ALL
    SELECT 'pos_cash_balance' AS TABLE_NAME, (SELECT COUNT(*) FROM pos_cash_balance) AS N_ROWS,
           (SELECT COUNT(*) FROM pos_cash_balance) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM pos_cash_balance)) AS N_REPEATED,
           (SELECT COUNT(*) FROM pos_cash_balance WHERE SK_ID_CURR IS NULL) AS N_NULL_CURR,
           (SELECT COUNT(*) FROM pos_cash_balance c WHERE c.SK_ID_PREV IS NULL OR NOT EXISTS (SELECT 1 FROM previous_application p WHERE p.SK_ID_PREV = c.SK_ID_PREV)) AS N_ORPHANS
    UNION ALL
    SELECT 'installments_payments' AS TABLE_NAME, (SELECT COUNT(*) FROM installments_payments) AS N_ROWS,
           (SELECT COUNT(*) FROM installments_payments) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM installments_payments)) AS N_REPEATED,
           (SELECT COUNT(*) FROM installments_payments WHERE SK_ID_CURR IS NULL) AS N_NULL_CURR,
           (SELECT COUNT(*) FROM installments_payments c WHERE c.SK_ID_PREV IS NULL OR NOT EXISTS (SELECT 1 FROM previous_application p WHERE p.SK_ID_PREV = c.SK_ID_PREV)) AS N_ORPHANS
    UNION ALL
    SELECT 'credit_card_balance' AS TABLE_NAME, (SELECT COUNT(*) FROM credit_card_balance) AS N_ROWS,
           (SELECT COUNT(*) FROM credit_card_balance) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM credit_card_balance)) AS N_REPEATED,
           (SELECT COUNT(*) FROM credit_card_balance WHERE SK_ID_CURR IS NULL) AS N_NULL_CURR,
           (SELECT COUNT(*) FROM credit_card_balance c WHERE c.SK_ID_PREV IS NULL OR NOT EXISTS (SELECT 1 FROM previous_application p WHERE p.SK_ID_PREV = c.SK_ID_PREV)) AS N_ORPHANS
