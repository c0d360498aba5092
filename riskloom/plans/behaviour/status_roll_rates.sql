WITH states AS (
    SELECT sk_id_bureau, months_balance, max(status) AS status
    FROM bureau_balance WHERE months_balance IS NOT NULL AND status IS NOT NULL GROUP BY ALL
)
SELECT credit_type, this.status AS from_status, next.status AS to_status, count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY credit_type, this.status) AS rate
FROM states AS this
JOIN states AS next
  ON next.sk_id_bureau = this.sk_id_bureau AND next.months_balance = this.months_balance::BIGINT + 1
LEFT JOIN bureau ON bureau.sk_id_bureau = this.sk_id_bureau
GROUP BY credit_type, this.status, next.status
