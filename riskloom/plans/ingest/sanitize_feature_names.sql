WITH cells AS ${application_categories}, names AS (
    SELECT row_number() OVER (ORDER BY column_index, level NULLS LAST)::INT AS position,
           column_name || '_' || coalesce(level, 'nan') AS raw_name,
           regexp_replace(raw_name, '[^A-Za-z0-9_]+', '_', 'g') AS plain
    FROM (
        SELECT column_index, column_name, level FROM cells
        UNION
        SELECT column_index, column_name, NULL FROM cells
    )
), numbered AS (
    SELECT position, raw_name,
           concat_ws('_', plain[:180], nullif(row_number() OVER full_twins - 1, 0)) AS full_name,
           concat_ws('_', plain[:160], nullif(row_number() OVER light_twins - 1, 0)) AS light_name
    FROM names
    WINDOW full_twins AS (PARTITION BY plain[:180] ORDER BY position),
           light_twins AS (PARTITION BY plain[:160] ORDER BY position)
)
SELECT *, count(*) OVER (PARTITION BY lower(light_name)) > 1 AS clash FROM numbered
