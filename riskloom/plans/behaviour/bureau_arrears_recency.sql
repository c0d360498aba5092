WITH rated AS (
    SELECT sk_id_bureau AS account, months_balance, try_cast(status AS INT) AS severity
    FROM bureau_balance
    WHERE months_balance IS NOT NULL AND status IN ('0', '1', '2', '3', '4', '5')
)
SELECT sk_id_curr, count(DISTINCT sk_id_bureau) AS n_accounts, count(DISTINCT account) AS n_rated,
       count(DISTINCT account) FILTER (severity > 0) AS n_in_arrears,
       max(severity) FILTER (months_balance >= -6) AS worst_6,
       max(severity) FILTER (months_balance >= -24) AS worst_24,
       max(severity) AS worst_ever,
       max(months_balance) FILTER (severity > 0) AS last_arrears_month
FROM bureau LEFT JOIN rated ON account = sk_id_bureau
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
