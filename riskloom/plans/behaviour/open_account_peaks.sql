WITH accounts AS (
    SELECT sk_id_curr, days_credit::DOUBLE AS opened,
           CASE WHEN NOT isnan(days_enddate_fact) THEN days_enddate_fact
                WHEN lower(trim(credit_active)) <> 'active' THEN least(days_credit_update, 0)
           END AS ended,
           if(ended <= 0, ended, 'infinity'::DOUBLE) AS closed
    FROM bureau WHERE sk_id_curr IS NOT NULL AND opened <= 0 AND closed > opened
), openings AS (
    SELECT sk_id_curr, day, count(*) FILTER (opened <= day AND day < closed) AS n_open,
           count(*) FILTER (isinf(closed)) AS n_open_now
    FROM (SELECT DISTINCT sk_id_curr, opened AS day FROM accounts) JOIN accounts USING (sk_id_curr)
    GROUP BY sk_id_curr, day
)
SELECT sk_id_curr, n_open_now, n_open AS peak_open, day AS peak_day
FROM openings
QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY n_open DESC, day DESC) = 1
