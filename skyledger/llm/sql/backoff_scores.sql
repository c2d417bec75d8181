WITH words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS position, unnest(words) AS word
    FROM (
        SELECT doc_id, regexp_replace(lower(text), '[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]', ' \0 ', 'g') AS spaced,
               regexp_extract_all(spaced, '[\pL\pM\pN]+') AS words
        FROM documents
    )
), ngrams AS (
    SELECT *, lag(word) OVER in_order || ' ' || word AS bigram,
           lag(word, 2) OVER in_order || ' ' || lag(word) OVER in_order || ' ' || word AS trigram
    FROM words
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY position)
), elsewhere AS (
    -- How often the other documents have the last 0, 1, 2 and 3 words.
    SELECT doc_id, position, greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS n0,
           count(word) OVER (PARTITION BY word) - count(word) OVER (PARTITION BY word, doc_id) AS n1,
           count(bigram) OVER (PARTITION BY bigram) - count(bigram) OVER (PARTITION BY bigram, doc_id) AS n2,
           count(trigram) OVER (PARTITION BY trigram) - count(trigram) OVER (PARTITION BY trigram, doc_id) AS n3
    FROM ngrams
), scored AS (
    SELECT doc_id, position, sign(n1) + sign(n2) + sign(n3) AS matched,
           CASE WHEN n3 > 0 THEN n3 / lag(n2) OVER in_order
                WHEN n2 > 0 THEN n2 / lag(n1) OVER in_order
                ELSE greatest(n1, 1) / n0 END AS ratio
    FROM elsewhere
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY position)
)
SELECT doc_id, count(position) AS n_words,
       coalesce(sum(log10(ratio * pow(0.4, least(position, 3) - matched))), 0) AS log10_score,
       [count(*) FILTER (matched = 0), count(*) FILTER (matched = 1),
        count(*) FILTER (matched = 2), count(*) FILTER (matched = 3)] AS n_by_order,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents
LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
