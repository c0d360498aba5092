SELECT table_name, column_name, count(*) AS n_rows,
       count(*) FILTER (number = 365243 OR text = 'XNA') AS n_replaced,
       count(*) - count(nullif(number, 365243)) - count(nullif(text, 'XNA')) AS n_null,
       avg(number) AS mean_before, avg(nullif(number, 365243)) AS mean_after
FROM ${source_cells}
WHERE column_name IN ('days_employed', 'code_gender', 'days_first_drawing', 'days_first_due',
                      'days_last_due_1st_version', 'days_last_due', 'days_termination')
GROUP BY ALL
