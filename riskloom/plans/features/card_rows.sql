-- The numbers of each card snapshot that names an applicant, without NaN.
SELECT sk_id_curr, if(isnan(COLUMNS(* EXCLUDE sk_id_curr)), NULL,
                      COLUMNS(* EXCLUDE sk_id_curr))::DOUBLE
FROM (
    SELECT * EXCLUDE (sk_id_prev, name_contract_status),
           amt_balance / nullif(amt_credit_limit_actual + 1, 0) AS cc_balance_limit_ratio,
           amt_drawings_current / nullif(amt_credit_limit_actual + 1, 0) AS cc_drawing_limit_ratio,
           amt_payment_current / nullif(amt_inst_min_regularity + 1, 0) AS cc_payment_min_ratio
    FROM credit_card_balance
    WHERE sk_id_curr IS NOT NULL
)
