WITH gaps AS (
    SELECT split, sk_id_curr, target, column_name, value IS NULL AS is_missing
    FROM ${application_numbers}
    UNION ALL
    SELECT split, sk_id_curr, target, column_name,
           level IS NULL OR (column_name = 'code_gender' AND level = 'XNA')
    FROM ${application_categories}
), positions AS (
    SELECT column_name, row_number() OVER () AS position FROM (DESCRIBE application_train)
), patterns AS (
    SELECT split, sk_id_curr, target,
           coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (is_missing), '')
               AS pattern,
           (count(*) FILTER (is_missing))::INT AS n_columns
    FROM gaps JOIN positions USING (column_name)
    GROUP BY ALL
)
SELECT pattern, n_columns, count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'test') AS n_test, avg((target = 1)::INT) AS default_rate
FROM patterns
GROUP BY ALL
