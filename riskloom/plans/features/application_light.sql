WITH figures AS (
    SELECT split, sk_id_curr,
           count(*) - count(value) AS n_missing,
           avg(value) FILTER (column_name LIKE 'ext_source%') AS rating_mean,
           stddev_samp(value) FILTER (column_name LIKE 'ext_source%') AS rating_std,
           coalesce(sum(value) FILTER (column_name LIKE 'flag_document%'), 0) AS documents
    FROM ${application_numbers} GROUP BY ALL
), categories AS (
    SELECT split, sk_id_curr,
           count(*) - count(level) AS n_unnamed,
           list(column_name || coalesce('=' || level, '_nan') ORDER BY column_index) AS indicators
    FROM ${application_categories} GROUP BY ALL
), cleaned AS (
    SELECT split,
           CASE WHEN NOT isnan(
                     COLUMNS('^(sk|target|cnt|amt|days|own|region|living|building|ext|flag_doc)'))
                THEN COLUMNS('^(sk|target|cnt|amt|days|own|region|living|building|ext|flag_doc)')
           END
    FROM (SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM ${applications})
)
SELECT split, cleaned.* EXCLUDE (split),
       (n_missing + n_unnamed + (target IS NULL)::INT)::INT AS app_missing_count,
       amt_credit / nullif(amt_income_total + 1, 0) AS app_credit_income_ratio,
       amt_annuity / nullif(amt_income_total + 1, 0) AS app_annuity_income_ratio,
       amt_goods_price / nullif(amt_credit + 1, 0) AS app_goods_credit_ratio,
       amt_annuity / nullif(amt_credit + 1, 0) AS app_annuity_credit_ratio,
       amt_income_total / nullif(cnt_fam_members + 1, 0) AS app_income_per_person,
       amt_credit / nullif(cnt_fam_members + 1, 0) AS app_credit_per_person,
       days_employed / nullif(days_birth::DOUBLE + 1, 0) AS app_employed_birth_ratio,
       rating_mean AS app_ext_source_mean,
       rating_std AS app_ext_source_std,
       ext_source_1 * ext_source_2 * ext_source_3 AS app_ext_source_prod,
       documents::BIGINT AS app_doc_sum,
       indicators
FROM cleaned JOIN figures USING (split, sk_id_curr) JOIN categories USING (split, sk_id_curr)
