WITH ranks AS (
    SELECT sk_id_curr, target = 1 AS positive, column_name[-1]::INT AS rating,
           rank() OVER (PARTITION BY column_name ORDER BY value DESC NULLS LAST)
               - rank() OVER (PARTITION BY column_name ORDER BY value NULLS LAST) AS risk_rank
    FROM ${application_numbers}
    WHERE split = 'train' AND column_name LIKE 'ext_source%'
), weightings AS (
    SELECT [a, b, 4 - a - b]::INT[] AS weights FROM range(5) AS x(a), range(5) AS y(b)
    WHERE a + b <= 4
), blends AS (
    SELECT weights, sk_id_curr, positive, sum(weights[rating] * risk_rank) AS risk
    FROM ranks, weightings GROUP BY ALL
), compared AS (
    SELECT *,
           count(*) FILTER (NOT positive) OVER (PARTITION BY weights ORDER BY risk)
           - count(*) FILTER (NOT positive) OVER (PARTITION BY weights, risk) / 2 AS wins
    FROM blends
), aucs AS (
    SELECT weights, avg(wins) FILTER (positive) / nullif(count(*) FILTER (NOT positive), 0) AS auc
    FROM compared GROUP BY weights
)
SELECT weights[1] AS weight_1, weights[2] AS weight_2, weights[3] AS weight_3, auc,
       auc IS NOT NULL AND row_number() OVER (
           ORDER BY auc DESC, len([w FOR w IN weights IF w > 0]), weights DESC) = 1 AS chosen
FROM aucs
