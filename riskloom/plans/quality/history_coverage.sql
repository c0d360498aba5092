SELECT split,
       (sk_id_curr IN (SELECT sk_id_curr FROM bureau)) IS TRUE AS has_bureau,
       (sk_id_curr IN (SELECT sk_id_curr FROM bureau JOIN bureau_balance USING (sk_id_bureau)))
           IS TRUE AS has_bureau_balance,
       (sk_id_curr IN (SELECT sk_id_curr FROM previous_application)) IS TRUE AS has_previous,
       (sk_id_curr IN (SELECT sk_id_curr FROM pos_cash_balance)) IS TRUE AS has_pos,
       (sk_id_curr IN (SELECT sk_id_curr FROM installments_payments)) IS TRUE AS has_installments,
       (sk_id_curr IN (SELECT sk_id_curr FROM credit_card_balance)) IS TRUE AS has_card,
       count(*) AS n_applicants, avg((target = 1)::INT) AS default_rate
FROM ${applications}
GROUP BY 1, 2, 3, 4, 5, 6, 7
