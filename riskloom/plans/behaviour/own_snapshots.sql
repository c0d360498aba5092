-- The dated snapshots of loans and cards.
SELECT 'pos' AS source, sk_id_prev, sk_id_curr, months_balance, sk_dpd
FROM pos_cash_balance WHERE months_balance IS NOT NULL
UNION ALL
SELECT 'card', sk_id_prev, sk_id_curr, months_balance, sk_dpd
FROM credit_card_balance WHERE months_balance IS NOT NULL
