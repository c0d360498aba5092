WITH events (table_name, account, days) AS (
    SELECT 'bureau', sk_id_bureau, [days_credit, days_enddate_fact, days_credit_update] FROM bureau
    UNION ALL SELECT 'bureau_balance', sk_id_bureau, [months_balance] FROM bureau_balance
    UNION ALL SELECT 'previous_application', sk_id_prev, [days_decision] FROM previous_application
    UNION ALL SELECT 'pos_cash_balance', sk_id_prev, [months_balance] FROM pos_cash_balance
    UNION ALL SELECT 'credit_card_balance', sk_id_prev, [months_balance] FROM credit_card_balance
    UNION ALL
    SELECT 'installments_payments', sk_id_prev, [days_entry_payment] FROM installments_payments
), offsets AS (
    SELECT *, list_max([d FOR d IN days IF d > 0 AND d <> 365243 AND NOT isnan(d)]) AS ahead
    FROM events
)
SELECT table_name, count(*) - count(ahead) AS n_kept, count(ahead) AS n_future,
       count(DISTINCT account) FILTER (ahead IS NOT NULL) AS n_accounts, max(ahead) AS max_offset
FROM offsets
GROUP BY table_name
