WITH months AS (
    SELECT source, sk_id_prev, months_balance, max(sk_dpd) AS dpd
    FROM ${own_snapshots} WHERE sk_dpd IS NOT NULL GROUP BY ALL
), overdue AS (
    SELECT *, months_balance - row_number() OVER (
               PARTITION BY source, sk_id_prev ORDER BY months_balance) AS streak
    FROM months WHERE dpd > 0
), streaks AS (
    SELECT source, sk_id_prev, min(months_balance) AS first_month,
           max(months_balance) AS last_month, count(*)::INT AS n_months, max(dpd) AS max_dpd
    FROM overdue GROUP BY source, sk_id_prev, streak
)
SELECT *, EXISTS (
    FROM months
    WHERE months.source = streaks.source AND months.sk_id_prev = streaks.sk_id_prev
      AND months_balance = last_month::BIGINT + 1
) AS cured
FROM streaks
