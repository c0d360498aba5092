WITH numbers AS (
    SELECT *, rank() OVER (PARTITION BY column_name ORDER BY value NULLS LAST) - 1 AS n_smaller,
           count(value) OVER (PARTITION BY column_name) AS n_values
    FROM ${application_numbers} WHERE split = 'train'
), cells AS (
    SELECT target, column_name, value,
           if(value IS NULL, NULL, (1 + 10 * n_smaller // n_values)::VARCHAR) AS bin
    FROM numbers
    UNION ALL
    SELECT target, column_name, NULL, level FROM ${application_categories} WHERE split = 'train'
), bins AS (
    SELECT column_name, bin, min(value) AS min_value, max(value) AS max_value, count(*) AS n_rows,
           count(*) FILTER (target = 1) AS n_positive
    FROM cells GROUP BY ALL
), shares AS (
    SELECT *, (n_positive + 0.5) / sum(n_positive + 0.5) OVER same_column AS bad,
           (n_rows - n_positive + 0.5) / sum(n_rows - n_positive + 0.5) OVER same_column AS good
    FROM bins WINDOW same_column AS (PARTITION BY column_name)
)
SELECT * EXCLUDE (good, bad), ln(good / bad) AS weight_of_evidence,
       sum((good - bad) * ln(good / bad)) OVER (PARTITION BY column_name) AS information_value
FROM shares
