-- One row per cell of the eight source tables, as text and, if it is one, as a number.
WITH cells AS (
    SELECT 'application_train' AS table_name, *
    FROM (SELECT {type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM application_train)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'application_test' AS table_name, *
    FROM (SELECT {type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM application_test)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bureau' AS table_name, *
    FROM (SELECT {type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM bureau)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bureau_balance' AS table_name, *
    FROM (SELECT {type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM bureau_balance)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'previous_application' AS table_name, *
    FROM (SELECT {type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM previous_application)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pos_cash_balance' AS table_name, *
    FROM (SELECT {type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM pos_cash_balance)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'installments_payments' AS table_name, *
    FROM (SELECT {type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM installments_payments)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'credit_card_balance' AS table_name, *
    FROM (SELECT {type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM credit_card_balance)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       CASE cell.type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(cell.type) END AS data_type,
       CASE WHEN cell.type = 'VARCHAR' THEN cell.text END AS text,
       CASE WHEN cell.type <> 'VARCHAR'
            THEN if(isnan(try_cast(cell.text AS DOUBLE)), NULL,
                    try_cast(cell.text AS DOUBLE)) END AS number
FROM cells
