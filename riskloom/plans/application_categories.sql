-- One row per application and text column.
SELECT split, sk_id_curr, target, ext_source_2,
       unnest(range(1, 8)) AS column_index,
       unnest(['name_contract_type', 'code_gender', 'flag_own_car', 'name_income_type',
               'name_education_type', 'occupation_type', 'organization_type']) AS column_name,
       unnest([name_contract_type, code_gender, flag_own_car, name_income_type,
               name_education_type, occupation_type, organization_type]) AS level
FROM ${applications}
