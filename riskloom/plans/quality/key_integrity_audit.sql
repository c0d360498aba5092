WITH children (table_name, key_name, key) AS (
    SELECT 'bureau', 'sk_id_curr', sk_id_curr FROM bureau
    UNION ALL SELECT 'previous_application', 'sk_id_curr', sk_id_curr FROM previous_application
    UNION ALL SELECT 'pos_cash_balance', 'sk_id_curr', sk_id_curr FROM pos_cash_balance
    UNION ALL SELECT 'installments_payments', 'sk_id_curr', sk_id_curr FROM installments_payments
    UNION ALL SELECT 'credit_card_balance', 'sk_id_curr', sk_id_curr FROM credit_card_balance
    UNION ALL SELECT 'bureau_balance', 'sk_id_bureau', sk_id_bureau FROM bureau_balance
    UNION ALL SELECT 'pos_cash_balance', 'sk_id_prev', sk_id_prev FROM pos_cash_balance
    UNION ALL SELECT 'installments_payments', 'sk_id_prev', sk_id_prev FROM installments_payments
    UNION ALL SELECT 'credit_card_balance', 'sk_id_prev', sk_id_prev FROM credit_card_balance
), parents (key_name, key, is_known) AS (
    SELECT DISTINCT 'sk_id_curr', sk_id_curr, true FROM ${applications}
    UNION ALL SELECT 'sk_id_bureau', sk_id_bureau, true FROM bureau
    UNION ALL SELECT 'sk_id_prev', sk_id_prev, true FROM previous_application
), counts AS (
    SELECT *, count(*) AS n FROM children GROUP BY ALL
)
SELECT table_name, key_name, sum(n)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS n_null_key,
       coalesce(sum(n) FILTER (key IS NOT NULL AND is_known IS NULL), 0)::BIGINT AS n_orphan_rows,
       count(key) - count(is_known) AS n_orphan_keys,
       (SELECT count(*) FROM parents WHERE parents.key_name = counts.key_name) - count(is_known)
           AS n_childless,
       coalesce(max(n) FILTER (key IS NOT NULL), 0) AS max_rows_per_key
FROM counts LEFT JOIN parents USING (key_name, key)
GROUP BY table_name, key_name
