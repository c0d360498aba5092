WITH ratings AS (
    SELECT column_name, level, -ext_source_2 AS risk, target = 1 AS positive
    FROM ${application_categories}
    WHERE split = 'train' AND NOT isnan(ext_source_2)
), compared AS (
    SELECT *,
           count(*) FILTER (NOT positive) OVER (PARTITION BY column_name, level ORDER BY risk)
           - count(*) FILTER (NOT positive) OVER (PARTITION BY column_name, level, risk) / 2 AS wins
    FROM ratings
)
SELECT column_name, level, count(*) FILTER (positive) AS n_positive,
       count(*) FILTER (NOT positive) AS n_negative,
       sum(wins) FILTER (positive) / nullif(n_positive * n_negative, 0) AS auc
FROM compared
GROUP BY column_name, level
