WITH shares AS (
    SELECT column_name, level,
           count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test,
           n_train / (SELECT nullif(count(*), 0) FROM application_train) AS train_share,
           n_test / (SELECT nullif(count(*), 0) FROM application_test) AS test_share,
           CASE WHEN n_train > 0 AND n_test > 0 THEN 'both' ELSE min(split) END AS seen_in
    FROM ${application_categories}
    GROUP BY column_name, level
)
SELECT *, sum(abs(train_share - test_share)) OVER (PARTITION BY column_name) / 2 AS column_distance
FROM shares
