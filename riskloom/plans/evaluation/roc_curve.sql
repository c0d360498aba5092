WITH points AS (
    SELECT DISTINCT column_name AS score_name, value AS cutoff,
           count(*) FILTER (target = 1) OVER so_far AS n_positive,
           count(*) FILTER (target <> 1) OVER so_far AS n_negative,
           count(*) FILTER (target = 1) OVER whole AS positives,
           count(*) FILTER (target <> 1) OVER whole AS negatives
    FROM ${application_numbers}
    WHERE split = 'train' AND column_name LIKE 'ext_source%' AND value IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name), so_far AS (whole ORDER BY value)
)
SELECT score_name, cutoff, n_positive, n_negative,
       n_positive / nullif(positives, 0) AS tpr, n_negative / nullif(negatives, 0) AS fpr,
       positives > 0 AND negatives > 0 AND row_number() OVER (
           PARTITION BY score_name
           ORDER BY n_positive * negatives - n_negative * positives DESC, cutoff) = 1 AS is_best
FROM points
