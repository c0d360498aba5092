-- Every record line with its ten unquoted fields, which are null if the line is malformed.
SELECT *,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){10}')
            THEN [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                  FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
       END AS fields
FROM application_lines
WHERE line <> '' AND NOT starts_with(line, 'SK_ID_CURR')
