WITH ratings AS (
    SELECT column_name AS score_name, -value AS risk, target = 1 AS positive
    FROM ${application_numbers}
    WHERE split = 'train' AND column_name LIKE 'ext_source%'
), compared AS (
    SELECT *,
           count(*) FILTER (NOT positive) OVER (PARTITION BY score_name ORDER BY risk)
           - count(*) FILTER (NOT positive) OVER (PARTITION BY score_name, risk) / 2 AS wins
    FROM ratings
)
SELECT score_name, count(risk) FILTER (positive) AS n_positive,
       count(risk) FILTER (NOT positive) AS n_negative, count(*) - count(risk) AS n_unscored,
       sum(wins) FILTER (positive AND risk IS NOT NULL) / nullif(n_positive * n_negative, 0) AS auc
FROM compared
GROUP BY score_name
