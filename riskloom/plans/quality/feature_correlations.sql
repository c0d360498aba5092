WITH cells AS (
    SELECT sk_id_curr, column_name, value FROM ${application_numbers} WHERE split = 'train'
    UNION ALL
    SELECT sk_id_curr, 'target', target FROM application_train
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n_rows,
       CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
             AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
            THEN corr(a.value, b.value) END AS correlation
FROM cells AS a JOIN cells AS b ON a.sk_id_curr = b.sk_id_curr AND a.column_name < b.column_name
GROUP BY ALL
