WITH history AS (
    SELECT sk_id_curr, count(*) AS n_payments, avg(ins_dpd) AS days_late_mean,
           max(ins_dpd) AS days_late_max, avg((ins_dpd > 0)::INT) AS late_share,
           coalesce(sum(ins_payment_diff), 0) AS shortfall_sum
    FROM ${payment_rows} GROUP BY sk_id_curr
)
SELECT split, sk_id_curr,
       if(isnan(amt_credit / nullif(amt_income_total + 1, 0)), NULL,
          amt_credit / nullif(amt_income_total + 1, 0)) AS credit_income_ratio,
       if(isnan(amt_annuity / nullif(amt_income_total + 1, 0)), NULL,
          amt_annuity / nullif(amt_income_total + 1, 0)) AS annuity_income_ratio,
       history.* EXCLUDE (sk_id_curr)
FROM ${applications} LEFT JOIN history USING (sk_id_curr)
