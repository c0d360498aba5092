WITH spine AS ${application_full}, indicator_names AS (
    SELECT unnest(indicators) AS feature FROM spine
    UNION
    SELECT column_name || '_nan' FROM ${application_categories}
), blocks AS (
    SELECT * FROM ${bureau_full}
    UNION ALL BY NAME SELECT * FROM ${previous_full}
    UNION ALL BY NAME SELECT 'pos' AS segment, * FROM ${pos_full}
    UNION ALL BY NAME SELECT 'cc' AS segment, * FROM ${credit_card_full}
), history AS (
    SELECT sk_id_curr,
           segment || '_' || feature || '_' || replace(statistic, '_value', '') AS feature, value
    FROM blocks UNPIVOT (value FOR statistic IN (COLUMNS('_value')))
    UNION ALL
    FROM ${installments_full} UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE sk_id_curr)))
), numbers AS (
    SELECT split, sk_id_curr, target,
           COLUMNS(* EXCLUDE (split, sk_id_curr, target, indicators))::DOUBLE
    FROM spine
)
SELECT split, sk_id_curr, target, feature, value
FROM numbers UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (split, sk_id_curr, target))))
UNION ALL
SELECT split, sk_id_curr, target, feature, list_contains(indicators, feature)::DOUBLE
FROM spine, indicator_names
UNION ALL
SELECT split, sk_id_curr, target, feature, value FROM spine JOIN history USING (sk_id_curr)
