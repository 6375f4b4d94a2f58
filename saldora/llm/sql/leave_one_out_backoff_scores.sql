WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), tokens AS (
    SELECT row_no, unnest(words) AS w3, generate_subscripts(words, 1) AS position FROM texts
), trigrams AS (
    SELECT *, lag(w3, 2) OVER in_text AS w1, lag(w3) OVER in_text AS w2
    FROM tokens WINDOW in_text AS (PARTITION BY row_no ORDER BY position)
), counted AS (
    SELECT row_no, position, greatest(count(*) OVER () - 1, 1) AS total,
           count(*) OVER (PARTITION BY w3) - 1 AS c1,
           if(position >= 2, count(*) OVER (PARTITION BY w2, w3) - 1, 0) AS c2,
           if(position >= 3, count(*) OVER (PARTITION BY w1, w2, w3) - 1, 0) AS c3
    FROM trigrams
), scored AS (
    SELECT row_no,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER in_text
                WHEN c2 > 0 THEN pow(0.4, least(position, 3) - 2) * c2 / lag(c1) OVER in_text
                WHEN c1 > 0 THEN pow(0.4, least(position, 3) - 1) * c1 / total
                ELSE pow(0.4, least(position, 3)) / total END AS score
    FROM counted WINDOW in_text AS (PARTITION BY row_no ORDER BY position)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(ln(score)), 0) AS log_score, exp(-avg(ln(score))) AS perplexity
FROM texts LEFT JOIN scored USING (row_no)
GROUP BY row_no, doc_id
