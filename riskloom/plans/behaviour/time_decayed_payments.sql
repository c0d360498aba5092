WITH weighted AS (
    SELECT *, pow(0.5, greatest(-days_instalment, 0) / half_life) AS weight
    FROM ${payment_rows}, (VALUES (90), (365)) AS half_lives(half_life)
    WHERE days_instalment IS NOT NULL
)
SELECT sk_id_curr, half_life, sum(weight) AS weight_sum,
       sum(weight * ins_dpd) / nullif(sum(weight) FILTER (ins_dpd IS NOT NULL), 0)
           AS days_late_mean,
       sum(weight * (ins_dpd > 0)::INT) / nullif(sum(weight) FILTER (ins_dpd IS NOT NULL), 0)
           AS late_share,
       sum(weight * ins_payment_diff) / nullif(sum(weight) FILTER (ins_payment_diff IS NOT NULL), 0)
           AS shortfall_mean
FROM weighted
GROUP BY ALL
