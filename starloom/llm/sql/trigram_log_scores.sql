-- Stupid-backoff trigram scores of each document under the counts of all others.
WITH split AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), ngrams AS (
    SELECT doc_id, place, word,
           lag(word) OVER earlier || ' ' || word AS bigram,
           lag(word, 2) OVER earlier || ' ' || lag(word) OVER earlier || ' ' || word AS trigram
    FROM words WINDOW earlier AS (PARTITION BY doc_id ORDER BY place)
), counted AS (
    SELECT *, count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS total,
           count(word) OVER (PARTITION BY word) - count(word) OVER (PARTITION BY word, doc_id) AS c1,
           count(bigram) OVER (PARTITION BY bigram) - count(bigram) OVER (PARTITION BY bigram, doc_id) AS c2,
           count(trigram) OVER (PARTITION BY trigram) - count(trigram) OVER (PARTITION BY trigram, doc_id) AS c3
    FROM ngrams
), scored AS (
    SELECT doc_id, c1 = 0 AS unknown, place = 2 AND c2 = 0 OR place > 2 AND c3 = 0 AS backed_off,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER earlier
                WHEN c2 > 0 THEN pow(0.4, least(place, 3) - 2) * c2 / lag(c1) OVER earlier
                ELSE pow(0.4, least(place, 3) - 1) * greatest(c1, 1) / greatest(total, 1) END AS score
    FROM counted WINDOW earlier AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (backed_off) AS n_backoffs,
       count(*) FILTER (unknown) AS n_unknown, coalesce(sum(log10(score)), 0) AS log10_score
FROM split LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
