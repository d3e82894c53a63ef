WITH RECURSIVE texts AS (
    SELECT DISTINCT doc_id, hash(text) AS row_hash, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents WHERE doc_id IS NOT NULL
), placed AS (
    SELECT doc_id, row_hash, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), spelled AS (
    SELECT DISTINCT doc_id, row_hash, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, row_hash ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM placed
    QUALIFY place <= greatest(n_words - 4, 1)
), shingled AS (
    SELECT doc_id, row_hash, count(shingle) AS n_shingles
    FROM texts LEFT JOIN spelled USING (doc_id, row_hash)
    GROUP BY doc_id, row_hash
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY n_shingles DESC) = 1
), held AS (
    SELECT doc_id, n_shingles, shingle FROM shingled JOIN spelled USING (doc_id, row_hash)
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM shingled
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM shingled JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
