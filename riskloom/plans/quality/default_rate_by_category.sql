WITH cells AS (
    SELECT column_name, level, target FROM ${application_categories} WHERE split = 'train'
    UNION ALL
    SELECT 'all', NULL, target FROM application_train
)
SELECT column_name, level, count(*) AS n_rows, count(*) FILTER (target = 1) AS n_positive,
       n_positive / n_rows AS default_rate,
       default_rate / (SELECT nullif(avg((target = 1)::INT), 0) FROM application_train) AS lift
FROM cells
GROUP BY column_name, level
