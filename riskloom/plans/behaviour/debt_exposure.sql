WITH outside AS (
    SELECT sk_id_curr, sum(if(isnan(amt_credit_sum_debt), NULL, amt_credit_sum_debt)) AS debt
    FROM bureau WHERE credit_active = 'Active' GROUP BY sk_id_curr
), snapshots AS (
    SELECT 'card' AS source, sk_id_curr, sk_id_prev, months_balance,
           if(isnan(amt_balance), NULL, amt_balance) AS amount
    FROM credit_card_balance
    UNION ALL
    SELECT 'pos', sk_id_curr, sk_id_prev, months_balance,
           if(isnan(cnt_instalment_future), NULL, cnt_instalment_future)
    FROM pos_cash_balance
), latest AS (
    SELECT * FROM snapshots
    QUALIFY months_balance >= -3 AND row_number() OVER (
        PARTITION BY source, sk_id_curr, sk_id_prev
        ORDER BY months_balance DESC NULLS LAST, amount DESC NULLS LAST) = 1
), own AS (
    SELECT latest.sk_id_curr, sum(amount) FILTER (source = 'card') AS cards,
           sum(amount * if(isnan(amt_annuity), NULL, amt_annuity)) FILTER (source = 'pos') AS loans
    FROM latest LEFT JOIN previous_application USING (sk_id_prev) GROUP BY ALL
)
SELECT split, sk_id_curr, coalesce(debt, 0) AS bureau_debt, coalesce(cards, 0) AS card_debt,
       coalesce(loans, 0) AS loan_debt, bureau_debt + card_debt + loan_debt AS total_debt,
       if(isnan((total_debt + amt_credit) / nullif(amt_income_total + 1, 0)), NULL,
          (total_debt + amt_credit) / nullif(amt_income_total + 1, 0))
           AS debt_income_ratio
FROM ${applications} LEFT JOIN outside USING (sk_id_curr) LEFT JOIN own USING (sk_id_curr)
