WITH levels AS (
    SELECT name_contract_status AS level FROM credit_card_balance UNION SELECT NULL
), cells AS (
    FROM ${card_rows} UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE sk_id_curr)))
    UNION ALL
    SELECT sk_id_curr, 'name_contract_status' || coalesce('=' || level, '_nan'),
           (name_contract_status IS NOT DISTINCT FROM level)::DOUBLE
    FROM credit_card_balance, levels
    WHERE sk_id_curr IS NOT NULL
)
SELECT sk_id_curr, feature, avg(value) AS mean_value, max(value) AS max_value,
       min(value) AS min_value, coalesce(sum(value), 0) AS sum_value, var_samp(value) AS var_value
FROM cells
GROUP BY ALL
