WITH cells AS (
    SELECT *,
           count(value) FILTER (split = 'train') OVER so_far
               / nullif(count(value) FILTER (split = 'train') OVER whole, 0) AS train_so_far,
           count(value) FILTER (split = 'test') OVER so_far
               / nullif(count(value) FILTER (split = 'test') OVER whole, 0) AS test_so_far
    FROM ${application_numbers}
    WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY value)
)
SELECT column_name,
       avg((value IS NULL)::INT) FILTER (split = 'train') AS train_null_share,
       avg((value IS NULL)::INT) FILTER (split = 'test') AS test_null_share,
       avg(value) FILTER (split = 'train') AS train_mean,
       avg(value) FILTER (split = 'test') AS test_mean,
       max(abs(train_so_far - test_so_far)) AS ks
FROM cells
GROUP BY column_name
