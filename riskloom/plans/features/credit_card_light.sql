WITH statistics AS (
    SELECT sk_id_curr,
           avg(COLUMNS(* EXCLUDE sk_id_curr)) AS "cc_\0_mean",
           max(COLUMNS(* EXCLUDE sk_id_curr)) AS "cc_\0_max",
           min(COLUMNS(* EXCLUDE sk_id_curr)) AS "cc_\0_min",
           coalesce(sum(COLUMNS(* EXCLUDE sk_id_curr)), 0) AS "cc_\0_sum"
    FROM ${card_rows} GROUP BY sk_id_curr
), statuses AS (
    WITH known AS (
        SELECT sk_id_curr, name_contract_status AS text FROM credit_card_balance
        WHERE sk_id_curr IS NOT NULL AND text IS NOT NULL
    ), counts AS (
        SELECT sk_id_curr, level, count(*) FILTER (text = level) AS n
        FROM known, (SELECT DISTINCT text AS level FROM known) GROUP BY ALL
    )
    SELECT sk_id_curr, list({level: level, n: n} ORDER BY level) AS cc_status_counts
    FROM counts GROUP BY sk_id_curr
)
SELECT * FROM statistics LEFT JOIN statuses USING (sk_id_curr)
