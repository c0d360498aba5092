-- Every record line with its outcome and typed fields.
WITH judged AS (
    SELECT *, CASE WHEN fields IS NULL THEN 'malformed'
                   WHEN regexp_full_match(fields[1], '[0-9]{1,18}(\.0)?') THEN 'ok'
                   ELSE 'bad_id' END AS outcome
    FROM ${line_fields}
), texts AS (
    SELECT *, CASE WHEN outcome = 'ok' THEN
        [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') THEN field END
         FOR field IN fields] END AS texts
    FROM judged
), numbers AS (
    SELECT *,
           [CASE WHEN regexp_full_match(
                          text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 THEN try_cast(text AS DOUBLE)
                 WHEN trim(text, ' ') = 'True' THEN 1
                 WHEN trim(text, ' ') = 'False' THEN 0 END
            FOR text IN texts[4:]] AS numbers
    FROM texts
)
SELECT line_id, sent_at, line, outcome,
       split_part(texts[1], '.', 1)::BIGINT AS sk_id_curr,
       texts[2] AS code_gender, texts[3] AS organization_type,
       numbers[1] AS cnt_children, numbers[2] AS amt_income_total, numbers[3] AS amt_credit,
       numbers[4] AS amt_annuity, numbers[5] AS days_employed, numbers[6] AS ext_source_2,
       numbers[7] AS flag_document_3,
       (list_count(texts[4:]) - list_count(numbers))::INT AS n_coerced
FROM numbers
