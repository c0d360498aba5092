SELECT table_name, column_name, min(number) AS min_value, max(number) AS max_value,
       CASE WHEN data_type = 'double' THEN 'float'
            WHEN min_value IS NULL THEN data_type
            WHEN min_value >= -128 AND max_value <= 127 THEN 'tinyint'
            WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
            WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS new_type
FROM ${source_cells}
WHERE data_type <> 'string'
GROUP BY table_name, column_name, data_type
