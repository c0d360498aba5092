WITH snapshots AS (
    SELECT sk_id_curr, months_balance, (source, sk_id_prev) AS account, sk_dpd > 0 AS overdue
    FROM ${own_snapshots}
    UNION ALL
    SELECT sk_id_curr, months_balance, ('bureau', sk_id_bureau), status IN ('1', '2', '3', '4', '5')
    FROM bureau_balance JOIN bureau USING (sk_id_bureau)
), months AS (
    SELECT sk_id_curr, months_balance, count(DISTINCT account) AS n_accounts,
           count(DISTINCT account) FILTER (overdue) AS n_overdue
    FROM snapshots WHERE sk_id_curr IS NOT NULL AND months_balance IS NOT NULL GROUP BY ALL
)
SELECT *,
       (sum(n_overdue) OVER (so_far RANGE BETWEEN 5 PRECEDING AND CURRENT ROW))::BIGINT
           AS overdue_6,
       months_balance - max(months_balance) FILTER (n_overdue > 0) OVER so_far
           AS months_since_overdue
FROM months
WINDOW so_far AS (PARTITION BY sk_id_curr ORDER BY months_balance)
