-- Daily volume, mean probability and decision mix of logged scores per model version.
SELECT CAST(timezone('UTC', logged_at) AS DATE) AS DAY, model_version, COUNT(*) AS N_ROWS,
       AVG(probability_of_default) AS MEAN_P,
       COUNT(*) FILTER (WHERE probability_of_default < 0.10) AS N_APPROVE,
       COUNT(*) FILTER (WHERE probability_of_default >= 0.10 AND probability_of_default < 0.25) AS N_REVIEW,
       COUNT(*) FILTER (WHERE probability_of_default >= 0.25) AS N_REJECT
FROM prediction_log GROUP BY ALL
