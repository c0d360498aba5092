WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY sk_id_curr ORDER BY days_instalment DESC) AS place
    FROM ${payment_rows} WHERE days_instalment IS NOT NULL
)
SELECT sk_id_curr, last_n, count(*) AS n_payments, avg(ins_dpd) AS days_late_mean,
       max(ins_dpd) AS days_late_max, coalesce(sum(ins_payment_diff), 0) AS shortfall_sum,
       avg(ins_payment_ratio) AS payment_ratio_mean, min(ins_payment_ratio) AS payment_ratio_min
FROM ranked JOIN (VALUES (3), (10), (30)) AS sizes(last_n) ON place <= last_n
GROUP BY ALL
