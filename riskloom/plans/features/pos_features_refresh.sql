SELECT *
FROM (
    SELECT sk_id_curr, count(*) AS n_rows, count(*) FILTER (months_balance >= -3) AS n_new
    FROM pos_cash_balance GROUP BY sk_id_curr
)
JOIN ${pos_light} USING (sk_id_curr)
