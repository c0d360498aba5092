WITH numbers AS (
    SELECT target = 1 AS positive,
           COLUMNS(lambda name: name NOT IN ('split', 'sk_id_curr', 'target', 'indicators')
                                AND name NOT LIKE '%counts')::DOUBLE
    FROM ${feature_table_light} WHERE split = 'train'
), cells AS (
    SELECT feature, round(value, 6) AS risk, positive
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE positive)))
), compared AS (
    SELECT *,
           count(*) FILTER (NOT positive) OVER (PARTITION BY feature ORDER BY risk)
           - count(*) FILTER (NOT positive) OVER (PARTITION BY feature, risk) / 2 AS wins
    FROM cells
)
SELECT feature, count(risk) FILTER (positive) AS n_positive,
       count(risk) FILTER (NOT positive) AS n_negative, count(*) - count(risk) AS n_null,
       sum(wins) FILTER (positive AND risk IS NOT NULL) / nullif(n_positive * n_negative, 0) AS auc
FROM compared
GROUP BY feature
