WITH lives AS (
    SELECT source, sk_id_prev, min(months_balance)::BIGINT AS first_month,
           max(months_balance) AS last_month, min(months_balance) FILTER (sk_dpd > 30) AS bad_month
    FROM ${own_snapshots} GROUP BY ALL
), exits AS (
    SELECT source, name_contract_type AS product, bad_month IS NOT NULL AS went_bad,
           coalesce(bad_month, last_month) - first_month AS age
    FROM lives LEFT JOIN previous_application USING (sk_id_prev)
), steps AS (
    SELECT step.source, step.product, step.age AS months_on_book, count(*) AS n_at_risk,
           count(*) FILTER (exits.age = step.age AND went_bad) AS n_went_bad
    FROM (SELECT DISTINCT source, product, age FROM exits) AS step
    JOIN exits ON exits.source = step.source AND exits.product IS NOT DISTINCT FROM step.product
              AND exits.age >= step.age
    GROUP BY step.source, step.product, step.age
)
SELECT *, 1 - product(1 - n_went_bad / n_at_risk)
              OVER (PARTITION BY source, product ORDER BY months_on_book) AS bad_rate
FROM steps
