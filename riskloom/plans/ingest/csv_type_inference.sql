WITH cells AS (
    SELECT file_name, position::INT AS position,
           CASE WHEN fields[position] NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null')
                THEN trim(fields[position], ' ') END AS text
    FROM ${line_fields}, range(1, 11) AS positions(position)
    WHERE fields IS NOT NULL
)
SELECT file_name, position, count(*) AS n_lines, count(*) - count(text) AS n_missing,
       CASE WHEN n_missing = 0 AND bool_and(regexp_full_match(text, '[+-]?[0-9]{1,18}'))
            THEN 'bigint'
            WHEN bool_and(regexp_full_match(
                     text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
                 IS NOT FALSE
            THEN 'double'
            WHEN n_missing = 0 AND bool_and(text IN ('True', 'False')) THEN 'boolean'
            ELSE 'string' END AS data_type
FROM cells
GROUP BY file_name, position
