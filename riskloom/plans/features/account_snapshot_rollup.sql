WITH levels AS (
    SELECT status AS level FROM bureau_balance UNION SELECT NULL
), cells AS (
    SELECT sk_id_bureau, 'months_balance' AS feature, months_balance::DOUBLE AS value
    FROM bureau_balance
    UNION ALL
    SELECT sk_id_bureau, 'status' || coalesce('=' || level, '_nan'),
           (status IS NOT DISTINCT FROM level)::DOUBLE
    FROM bureau_balance, levels
), features AS (
    SELECT 'months_balance' AS feature
    UNION ALL
    SELECT 'status' || coalesce('=' || level, '_nan') FROM levels
), statistics AS (
    SELECT sk_id_bureau, feature, min(value) AS min_value, max(value) AS max_value,
           avg(value) AS mean_value, count(*) AS n_snapshots
    FROM cells GROUP BY ALL
)
SELECT sk_id_bureau, sk_id_curr, feature, min_value, max_value, mean_value, n_snapshots
FROM (SELECT sk_id_bureau, sk_id_curr, feature FROM bureau, features)
LEFT JOIN statistics USING (sk_id_bureau, feature)
