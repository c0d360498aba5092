WITH ordered AS (
    SELECT sk_id_curr, sk_id_prev, days_decision, name_contract_status AS status,
           if(isnan(amt_credit / nullif(amt_application + 1, 0)), NULL,
              amt_credit / nullif(amt_application + 1, 0)) AS granted,
           row_number() OVER (
               PARTITION BY sk_id_curr ORDER BY days_decision DESC NULLS LAST, sk_id_prev DESC
           ) AS place
    FROM previous_application WHERE sk_id_curr IS NOT NULL
)
SELECT sk_id_curr,
       max(sk_id_prev) FILTER (place = 1) AS last_sk_id_prev,
       max(status) FILTER (place = 1) AS last_status,
       count(*) FILTER (place <= 5) AS n_recent,
       count(*) FILTER (place <= 5 AND status = 'Approved') AS n_approved,
       count(*) FILTER (place <= 5 AND status = 'Refused') AS n_refused,
       avg(granted) FILTER (place <= 5) AS granted_ratio_mean,
       coalesce(min(place - 1) FILTER (status IS DISTINCT FROM 'Refused'), count(*)) AS refusal_run,
       max(days_decision) FILTER (status = 'Approved') AS days_last_approved
FROM ordered
GROUP BY sk_id_curr
