-- One row per application and numeric input, with NaN and the employment placeholder as null.
SELECT split, sk_id_curr, target, column_name, if(isnan(value), NULL, value) AS value
FROM (
    SELECT split, sk_id_curr, target,
           COLUMNS('^(cnt|amt|days|own|region|living|building|ext|flag_document)_')::DOUBLE
    FROM (SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM ${applications})
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (split, sk_id_curr, target))))
