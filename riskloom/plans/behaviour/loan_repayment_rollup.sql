WITH payments AS (
    SELECT DISTINCT CASE WHEN NOT isnan(COLUMNS(*)) THEN COLUMNS(*) END FROM installments_payments
), instalments AS (
    SELECT sk_id_prev, coalesce(max(amt_instalment), 0) AS owed,
           coalesce(sum(amt_payment), 0) AS paid,
           max(days_entry_payment) - min(days_instalment) AS delay
    FROM payments GROUP BY sk_id_prev, num_instalment_version, num_instalment_number
), loans AS (
    SELECT sk_id_prev, sk_id_curr, if(isnan(amt_credit), NULL, amt_credit) AS amt_credit
    FROM previous_application
)
SELECT sk_id_prev, sk_id_curr, count(*) AS n_instalments,
       count(*) FILTER (owed - paid > 5e-3) AS n_short, count(*) FILTER (delay > 0) AS n_late,
       sum(owed) AS owed, sum(paid) AS paid, max(delay) AS max_delay, amt_credit,
       sum(paid) / nullif(amt_credit + 1, 0) AS paid_credit_ratio
FROM instalments LEFT JOIN loans USING (sk_id_prev)
GROUP BY sk_id_prev, sk_id_curr, amt_credit
