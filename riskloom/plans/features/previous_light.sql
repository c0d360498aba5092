WITH numbers AS (
    SELECT sk_id_curr, if(isnan(COLUMNS(* EXCLUDE sk_id_curr)), NULL,
                          COLUMNS(* EXCLUDE sk_id_curr))::DOUBLE
    FROM (
        SELECT sk_id_curr, COLUMNS('^(amt|rate|hour|nflag|cnt)_|days_decision'),
               amt_credit / nullif(amt_application + 1, 0) AS prev_credit_application_ratio,
               amt_annuity / nullif(amt_credit + 1, 0) AS prev_annuity_credit_ratio,
               amt_down_payment / nullif(amt_credit + 1, 0) AS prev_down_payment_ratio
        FROM previous_application WHERE sk_id_curr IS NOT NULL
    )
), statistics AS (
    SELECT sk_id_curr,
           avg(COLUMNS(* EXCLUDE sk_id_curr)) AS "prev_\0_mean",
           max(COLUMNS(* EXCLUDE sk_id_curr)) AS "prev_\0_max",
           min(COLUMNS(* EXCLUDE sk_id_curr)) AS "prev_\0_min",
           coalesce(sum(COLUMNS(* EXCLUDE sk_id_curr)), 0) AS "prev_\0_sum"
    FROM numbers GROUP BY sk_id_curr
), statuses AS (
    WITH known AS (
        SELECT sk_id_curr, name_contract_status AS text FROM previous_application
        WHERE sk_id_curr IS NOT NULL AND text IS NOT NULL
    ), counts AS (
        SELECT sk_id_curr, level, count(*) FILTER (text = level) AS n
        FROM known, (SELECT DISTINCT text AS level FROM known) GROUP BY ALL
    )
    SELECT sk_id_curr, list({level: level, n: n} ORDER BY level) AS prev_status_counts
    FROM counts GROUP BY sk_id_curr
)
SELECT * FROM statistics LEFT JOIN statuses USING (sk_id_curr)
