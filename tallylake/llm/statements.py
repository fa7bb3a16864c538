"""Reference implementations of selected corpus queries in DuckDB SQL."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 10
"""

LANGUAGE_MODEL_SCORES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\pL\pM\pN]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS g1 FROM split
), grams AS (
    SELECT *, lag(g1) OVER w || ' ' || g1 AS g2,
        lag(g1, 2) OVER w || ' ' || lag(g1) OVER w || ' ' || g1 AS g3
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
        greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS c0,
        count(g1) OVER (PARTITION BY g1) - count(g1) OVER (PARTITION BY g1, doc_id) AS c1,
        count(g2) OVER (PARTITION BY g2) - count(g2) OVER (PARTITION BY g2, doc_id) AS c2,
        count(g3) OVER (PARTITION BY g3) - count(g3) OVER (PARTITION BY g3, doc_id) AS c3
    FROM grams
), scored AS (
    SELECT doc_id, least(place, 3) AS longest, sign(c1) + sign(c2) + sign(c3) AS n,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER w
             WHEN c2 > 0 THEN c2 / lag(c1) OVER w
             ELSE greatest(c1, 1) / c0 END AS frequency
    FROM elsewhere WINDOW w AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(n) AS n_words,
    coalesce(sum(log10(frequency) + (longest - n) * log10(0.4)), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity,
    [count(*) FILTER (n = 0), count(*) FILTER (n = 1),
     count(*) FILTER (n = 2), count(*) FILTER (n = 3)] AS matched
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
"""
