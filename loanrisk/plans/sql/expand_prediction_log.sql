-- Typed request fields parsed from each prediction-log row.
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
