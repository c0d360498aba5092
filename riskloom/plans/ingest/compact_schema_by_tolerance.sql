WITH errors AS (
    SELECT table_name, column_name,
           CASE WHEN data_type = 'double' AND isfinite(number)
                THEN abs(number - number::FLOAT::DOUBLE) ELSE 0 END AS error
    FROM ${source_cells}
    WHERE table_name <> 'bureau_balance'
)
SELECT table_name, column_name, max(error) AS max_error,
       count(*) FILTER (error > 5e-4) AS n_over,
       CASE WHEN n_over > 0 THEN 'double' ELSE any_value(by_range.new_type) END AS new_type
FROM errors JOIN ${compact_schema_by_range} AS by_range USING (table_name, column_name)
GROUP BY table_name, column_name
