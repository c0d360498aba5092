WITH payments AS (
    SELECT sk_id_curr,
           CASE sign(days_entry_payment - days_instalment) WHEN 1 THEN 'late' WHEN -1 THEN 'early'
                WHEN 0 THEN 'on_time' ELSE 'undated' END AS segment,
           abs(days_entry_payment - days_instalment) AS gap, amt_payment,
           ins_payment_diff AS shortfall
    FROM ${payment_rows}
)
SELECT sk_id_curr, segment, count(*) AS n_payments,
       count(*) / sum(count(*)) OVER (PARTITION BY sk_id_curr) AS share,
       avg(COLUMNS('gap|amt_payment|shortfall')) AS "\0_mean",
       max(COLUMNS('gap|amt_payment|shortfall')) AS "\0_max",
       min(COLUMNS('gap|amt_payment|shortfall')) AS "\0_min",
       coalesce(sum(COLUMNS('gap|amt_payment|shortfall')), 0) AS "\0_sum",
       var_samp(COLUMNS('gap|amt_payment|shortfall')) AS "\0_var"
FROM payments
GROUP BY sk_id_curr, segment
