WITH numbers AS (
    SELECT sk_id_bureau, COLUMNS('^(days|amt|cnt|credit_day)_')::DOUBLE,
           amt_credit_sum_debt / nullif(amt_credit_sum + 1, 0) AS buro_credit_debt_ratio,
           amt_credit_sum_overdue / nullif(amt_credit_sum + 1, 0) AS buro_credit_overdue_ratio,
           days_credit_enddate - days_credit AS buro_credit_duration,
           days_enddate_fact - days_credit_enddate AS buro_enddate_fact_diff
    FROM bureau
), texts AS (
    SELECT sk_id_bureau, name, text
    FROM bureau UNPIVOT INCLUDE NULLS (text FOR name IN (credit_active, credit_type))
), levels AS (
    SELECT name, text AS level FROM texts UNION SELECT name, NULL FROM texts
), cells AS (
    SELECT sk_id_bureau, feature, if(isnan(value), NULL, value) AS value
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE sk_id_bureau)))
    UNION ALL
    SELECT sk_id_bureau, name || coalesce('=' || level, '_nan'),
           (text IS NOT DISTINCT FROM level)::DOUBLE
    FROM texts JOIN levels USING (name)
    UNION ALL
    SELECT sk_id_bureau, 'bb_' || feature || unnest(['_min', '_max', '_mean', '_size']),
           unnest([min_value, max_value, mean_value, n_snapshots])
    FROM ${account_snapshot_rollup}
), segments AS (
    SELECT sk_id_bureau, sk_id_curr,
           unnest(['buro', CASE credit_active WHEN 'Active' THEN 'active'
                                              WHEN 'Closed' THEN 'closed' END]) AS segment
    FROM bureau
)
SELECT sk_id_curr, segment, feature, avg(value) AS mean_value, max(value) AS max_value,
       min(value) AS min_value, coalesce(sum(value), 0) AS sum_value, var_samp(value) AS var_value
FROM cells JOIN segments USING (sk_id_bureau)
WHERE sk_id_curr IS NOT NULL AND segment IS NOT NULL
GROUP BY ALL
