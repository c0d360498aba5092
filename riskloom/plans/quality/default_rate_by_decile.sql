WITH features AS (
    SELECT target,
           amt_credit / nullif(amt_income_total + 1, 0) AS credit_income_ratio,
           amt_annuity / nullif(amt_income_total + 1, 0) AS annuity_income_ratio,
           days_birth::DOUBLE AS days_birth, nullif(days_employed, 365243)::DOUBLE AS days_employed,
           ext_source_1, ext_source_2, ext_source_3
    FROM application_train
), cells AS (
    SELECT target, feature, if(isnan(value), NULL, value) AS value
    FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE target)))
), placed AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1 AS n_smaller,
           count(value) OVER (PARTITION BY feature) AS n_values
    FROM cells
)
SELECT feature,
       (CASE WHEN value IS NULL THEN 0 ELSE 1 + 10 * n_smaller // n_values END)::INT AS decile,
       min(value) AS min_value, max(value) AS max_value, count(*) AS n_rows,
       count(*) FILTER (target = 1) AS n_positive, avg((target = 1)::INT) AS default_rate
FROM placed
GROUP BY ALL
