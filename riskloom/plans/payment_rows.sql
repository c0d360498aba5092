-- Payment rows that name an applicant, without NaN and with their four derived columns.
SELECT *,
       amt_payment / nullif(amt_instalment + 1, 0) AS ins_payment_ratio,
       amt_instalment - amt_payment AS ins_payment_diff,
       CASE WHEN days_entry_payment < days_instalment THEN 0
            ELSE days_entry_payment - days_instalment END AS ins_dpd,
       CASE WHEN days_instalment < days_entry_payment THEN 0
            ELSE days_instalment - days_entry_payment END AS ins_dbd
FROM (
    SELECT sk_id_curr, if(isnan(COLUMNS(* EXCLUDE (sk_id_curr, sk_id_prev))), NULL,
                          COLUMNS(* EXCLUDE (sk_id_curr, sk_id_prev)))::DOUBLE
    FROM installments_payments
    WHERE sk_id_curr IS NOT NULL
)
