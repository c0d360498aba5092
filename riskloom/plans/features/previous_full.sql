WITH numbers AS (
    SELECT sk_id_prev, COLUMNS('^(amt|rate|hour|nflag|cnt)_|days_decision')::DOUBLE,
           nullif(COLUMNS('^days_(first|last|termination)'), 365243),
           amt_credit / nullif(amt_application + 1, 0) AS prev_credit_application_ratio,
           amt_annuity / nullif(amt_credit + 1, 0) AS prev_annuity_credit_ratio,
           amt_down_payment / nullif(amt_credit + 1, 0) AS prev_down_payment_ratio,
           amt_goods_price / nullif(amt_credit + 1, 0) AS prev_goods_credit_ratio
    FROM previous_application
), texts AS (
    SELECT sk_id_prev, name, text
    FROM previous_application UNPIVOT INCLUDE NULLS (
        text FOR name IN (name_contract_type, name_contract_status, channel_type))
), levels AS (
    SELECT name, text AS level FROM texts UNION SELECT name, NULL FROM texts
), cells AS (
    SELECT sk_id_prev, feature, if(isnan(value), NULL, value) AS value
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE sk_id_prev)))
    UNION ALL
    SELECT sk_id_prev, name || coalesce('=' || level, '_nan'),
           (text IS NOT DISTINCT FROM level)::DOUBLE
    FROM texts JOIN levels USING (name)
), segments AS (
    SELECT sk_id_prev, sk_id_curr,
           unnest(['prev', CASE name_contract_status WHEN 'Approved' THEN 'prev_approved'
                                WHEN 'Refused' THEN 'prev_refused' END]) AS segment
    FROM previous_application
)
SELECT sk_id_curr, segment, feature, avg(value) AS mean_value, max(value) AS max_value,
       min(value) AS min_value, coalesce(sum(value), 0) AS sum_value, var_samp(value) AS var_value
FROM cells JOIN segments USING (sk_id_prev)
WHERE sk_id_curr IS NOT NULL AND segment IS NOT NULL
GROUP BY ALL
