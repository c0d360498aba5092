WITH numbers AS (
    SELECT sk_id_curr, if(isnan(COLUMNS(* EXCLUDE sk_id_curr)), NULL,
                          COLUMNS(* EXCLUDE sk_id_curr))::DOUBLE
    FROM (
        SELECT sk_id_curr, COLUMNS('^(days|amt|cnt|credit_day)_'),
               amt_credit_sum_debt / nullif(amt_credit_sum + 1, 0) AS buro_debt_credit_ratio,
               amt_credit_sum_overdue / nullif(amt_credit_sum + 1, 0) AS buro_overdue_credit_ratio,
               days_credit_enddate - days_credit AS buro_duration
        FROM bureau WHERE sk_id_curr IS NOT NULL
    )
), statistics AS (
    SELECT sk_id_curr,
           avg(COLUMNS(* EXCLUDE sk_id_curr)) AS "buro_\0_mean",
           max(COLUMNS(* EXCLUDE sk_id_curr)) AS "buro_\0_max",
           min(COLUMNS(* EXCLUDE sk_id_curr)) AS "buro_\0_min",
           coalesce(sum(COLUMNS(* EXCLUDE sk_id_curr)), 0) AS "buro_\0_sum"
    FROM numbers GROUP BY sk_id_curr
), statuses AS (
    WITH known AS (
        SELECT sk_id_curr, credit_active AS text FROM bureau
        WHERE sk_id_curr IS NOT NULL AND text IS NOT NULL
    ), counts AS (
        SELECT sk_id_curr, level, count(*) FILTER (text = level) AS n
        FROM known, (SELECT DISTINCT text AS level FROM known) GROUP BY ALL
    )
    SELECT sk_id_curr, list({level: level, n: n} ORDER BY level) AS buro_active_counts
    FROM counts GROUP BY sk_id_curr
), kinds AS (
    WITH known AS (
        SELECT sk_id_curr, credit_type AS text FROM bureau
        WHERE sk_id_curr IS NOT NULL AND text IS NOT NULL
    ), counts AS (
        SELECT sk_id_curr, level, count(*) FILTER (text = level) AS n
        FROM known, (SELECT DISTINCT text AS level FROM known) GROUP BY ALL
    )
    SELECT sk_id_curr, list({level: level, n: n} ORDER BY level) AS buro_type_counts
    FROM counts GROUP BY sk_id_curr
)
SELECT * FROM statistics LEFT JOIN statuses USING (sk_id_curr) LEFT JOIN kinds USING (sk_id_curr)
