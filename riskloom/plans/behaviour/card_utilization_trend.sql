WITH months AS (
    SELECT sk_id_curr, months_balance,
           sum(amt_balance) / nullif(sum(amt_credit_limit_actual) + 1, 0) AS utilization
    FROM credit_card_balance
    WHERE sk_id_curr IS NOT NULL AND months_balance IS NOT NULL
      AND NOT isnan(amt_balance) AND NOT isnan(amt_credit_limit_actual)
    GROUP BY ALL
)
SELECT sk_id_curr, period, count(*) AS n_months, avg(utilization) AS utilization_mean,
       max(utilization) AS utilization_max, count(*) FILTER (utilization > 1) AS n_over_limit,
       CASE WHEN count(*) > 1 THEN regr_slope(utilization, months_balance) END AS slope
FROM months
JOIN (VALUES ('last_3', -3), ('last_12', -12), ('all', NULL)) AS periods(period, start)
  ON (months_balance >= start) IS NOT FALSE
WHERE utilization IS NOT NULL
GROUP BY ALL
