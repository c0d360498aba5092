WITH applicants AS (
    SELECT split, sk_id_curr, name_income_type, name_education_type,
           if(isnan(amt_income_total), NULL, amt_income_total) AS income,
           if(isnan(amt_credit / nullif(amt_income_total + 1, 0)), NULL,
              amt_credit / nullif(amt_income_total + 1, 0)) AS burden
    FROM ${applications}
)
SELECT split, sk_id_curr, count(*) OVER peers AS n_peers,
       CASE WHEN income IS NOT NULL THEN (rank() OVER by_income - 1 + count(*) OVER by_income)
                                         / (2 * count(income) OVER peers) END AS income_rank,
       CASE WHEN burden IS NOT NULL THEN (rank() OVER by_burden - 1 + count(*) OVER by_burden)
                                         / (2 * count(burden) OVER peers) END AS burden_rank,
       median(income) OVER peers AS peer_income_median
FROM applicants
WINDOW peers AS (PARTITION BY name_income_type, name_education_type),
       by_income AS (peers ORDER BY income NULLS LAST),
       by_burden AS (peers ORDER BY burden NULLS LAST)
