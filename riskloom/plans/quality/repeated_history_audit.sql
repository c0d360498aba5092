WITH slots (table_name, account, month, n_rows, n_versions) AS (
    SELECT 'bureau_balance', sk_id_bureau, months_balance, count(*), count(DISTINCT snapshot)
    FROM bureau_balance AS snapshot GROUP BY ALL
    UNION ALL
    SELECT 'pos_cash_balance', sk_id_prev, months_balance, count(*), count(DISTINCT snapshot)
    FROM pos_cash_balance AS snapshot GROUP BY ALL
    UNION ALL
    SELECT 'credit_card_balance', sk_id_prev, months_balance, count(*), count(DISTINCT snapshot)
    FROM credit_card_balance AS snapshot GROUP BY ALL
)
SELECT table_name, coalesce(sum(n_rows), 0)::BIGINT AS n_rows, count(n_versions) AS n_slots,
       coalesce(sum(n_rows - n_versions), 0)::BIGINT AS n_copies,
       count(*) FILTER (n_versions > 1) AS n_conflicts,
       count(DISTINCT account) FILTER (n_rows > 1) AS n_accounts_affected
FROM (VALUES ('bureau_balance'), ('pos_cash_balance'), ('credit_card_balance')) audited (table_name)
LEFT JOIN slots USING (table_name)
GROUP BY table_name
