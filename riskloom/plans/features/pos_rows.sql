-- The numbers of each loan snapshot that names an applicant, without NaN.
SELECT sk_id_curr, if(isnan(COLUMNS(* EXCLUDE sk_id_curr)), NULL,
                      COLUMNS(* EXCLUDE sk_id_curr))::DOUBLE
FROM (
    SELECT * EXCLUDE (sk_id_prev, name_contract_status),
           cnt_instalment_future / nullif(cnt_instalment + 1, 0) AS pos_remaining_ratio
    FROM pos_cash_balance
    WHERE sk_id_curr IS NOT NULL
)
