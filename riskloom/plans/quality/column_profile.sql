SELECT table_name, column_name, data_type, count(*) AS n_rows,
       count(*) - count(text) - count(number) AS n_null,
       CASE WHEN data_type <> 'string' THEN count(*) FILTER (number = 0) END AS n_zero,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
       stddev_samp(number) AS std_value
FROM ${source_cells}
GROUP BY table_name, column_name, data_type
