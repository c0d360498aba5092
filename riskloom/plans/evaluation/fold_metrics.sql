WITH dealt AS (
    SELECT -ext_source_2 AS risk, target = 1 AS positive,
           (row_number() OVER (PARTITION BY target = 1 ORDER BY sk_id_curr) - 1) % 5 + 1 AS own_fold
    FROM application_train
), ratings AS (
    SELECT unnest([0, own_fold]) AS fold, risk, positive FROM dealt WHERE NOT isnan(risk)
), compared AS (
    SELECT *,
           count(*) FILTER (NOT positive) OVER (PARTITION BY fold ORDER BY risk)
           - count(*) FILTER (NOT positive) OVER (PARTITION BY fold, risk) / 2 AS wins
    FROM ratings
)
SELECT fold::INT AS fold, count(*) FILTER (positive) AS n_positive,
       count(*) FILTER (NOT positive) AS n_negative,
       sum(wins) FILTER (positive) / nullif(n_positive * n_negative, 0) AS auc
FROM range(6) AS folds(fold) LEFT JOIN compared USING (fold)
GROUP BY fold
