WITH cells AS ${application_categories}, vocabulary AS (
    SELECT *, (row_number() OVER (ORDER BY column_index, level NULLS LAST) - 1)::INT AS indicator
    FROM (
        SELECT column_index, level FROM cells WHERE split = 'train'
        UNION
        SELECT column_index, NULL FROM cells
    )
)
SELECT split, sk_id_curr, (SELECT count(*)::INT FROM vocabulary) AS width,
       coalesce(list(indicator ORDER BY indicator) FILTER (indicator IS NOT NULL), []) AS ones,
       (count(*) - count(indicator))::INT AS n_unseen
FROM cells LEFT JOIN vocabulary
  ON cells.column_index = vocabulary.column_index
 AND cells.level IS NOT DISTINCT FROM vocabulary.level
GROUP BY split, sk_id_curr
