SELECT sk_id_curr,
       avg(COLUMNS(* EXCLUDE sk_id_curr)) AS "ins_\0_mean",
       max(COLUMNS(* EXCLUDE sk_id_curr)) AS "ins_\0_max",
       min(COLUMNS(* EXCLUDE sk_id_curr)) AS "ins_\0_min",
       coalesce(sum(COLUMNS(* EXCLUDE sk_id_curr)), 0) AS "ins_\0_sum",
       var_samp(COLUMNS(* EXCLUDE sk_id_curr)) AS "ins_\0_var"
FROM ${payment_rows}
GROUP BY sk_id_curr
