WITH cells AS (
    SELECT CASE WHEN table_name LIKE 'application%' THEN 'application' ELSE table_name END
               AS source,
           column_name, text AS level
    FROM ${source_cells}
    WHERE data_type = 'string'
), weighted AS (
    SELECT *, 1 AS weight FROM cells
    UNION ALL
    SELECT DISTINCT source, column_name, NULL, 0 FROM cells
)
SELECT source, column_name,
       row_number() OVER (PARTITION BY source, column_name ORDER BY level NULLS LAST)::INT
           AS position,
       level, sum(weight)::BIGINT AS n_rows
FROM weighted
GROUP BY source, column_name, level
