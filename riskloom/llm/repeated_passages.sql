WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT serial, doc_id, len(words) AS n_words, unnest(words) AS word,
           unnest(range(len(words))) AS place
    FROM texts
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
                  PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
              ) AS passage
    FROM words
),
judged AS (
    SELECT serial, place, word,
           place + 50 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY serial ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
),
remains AS (
    SELECT serial, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM covered
    WHERE NOT removed
    GROUP BY serial
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN remains USING (serial)
