-- Decision band and risk score of every logged probability.
SELECT logged_at, model_version, probability_of_default AS P,
       CASE WHEN probability_of_default IS NULL THEN NULL WHEN probability_of_default < 0.10 THEN 'APPROVE'
            WHEN probability_of_default < 0.25 THEN 'REVIEW' ELSE 'REJECT' END AS DECISION,
       CAST(FLOOR(300.0 + (1.0 - probability_of_default) * 550.0) AS INTEGER) AS RISK_SCORE
FROM prediction_log
