-- The light features, with unknown gender as missing and three more ratios.
SELECT * REPLACE (
           app_missing_count + list_contains(indicators, 'code_gender=XNA')::INT
               AS app_missing_count,
           [CASE name WHEN 'code_gender=XNA' THEN 'code_gender_nan' ELSE name END
            FOR name IN indicators] AS indicators
       ),
       amt_income_total / nullif(cnt_children::DOUBLE + 1, 0) AS app_income_per_child,
       days_registration / nullif(days_birth::DOUBLE + 1, 0) AS app_registration_birth_ratio,
       days_id_publish / nullif(days_birth::DOUBLE + 1, 0) AS app_id_birth_ratio
FROM ${application_light}
