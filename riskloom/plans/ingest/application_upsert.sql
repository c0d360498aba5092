WITH winners AS (
    SELECT * EXCLUDE (sent_at, line, outcome, n_coerced)
    FROM ${parsed_lines}
    WHERE outcome = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY sk_id_curr ORDER BY sent_at DESC NULLS LAST, line_id DESC) = 1
)
SELECT sk_id_curr, code_gender, organization_type,
       if(isnan(COLUMNS(['cnt_children', 'amt_income_total', 'amt_credit', 'amt_annuity',
                       'days_employed', 'ext_source_2', 'flag_document_3'])), NULL,
          COLUMNS(['cnt_children', 'amt_income_total', 'amt_credit', 'amt_annuity',
                       'days_employed', 'ext_source_2', 'flag_document_3']))::DOUBLE,
       NULL::BIGINT AS line_id, 'kept' AS origin
FROM application_test ANTI JOIN winners USING (sk_id_curr)
UNION ALL BY NAME
SELECT *, CASE WHEN sk_id_curr IN (SELECT sk_id_curr FROM application_test) THEN 'updated'
               ELSE 'inserted' END AS origin
FROM winners
