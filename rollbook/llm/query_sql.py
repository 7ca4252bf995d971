"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale."""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM split),
windows AS (
    SELECT doc_id, n, string_agg(word, ' ') OVER twenty AS passage
    FROM words
    WINDOW twenty AS (PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER twenty = 20),
later AS (
    SELECT doc_id, n FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, n) > 1),
removed AS (SELECT DISTINCT doc_id, n + unnest(range(20)) AS n, true AS gone FROM later)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY n) FILTER (gone IS NULL), '')) AS kept_sha256
FROM split LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, n)
GROUP BY doc_id
"""

# Computes every column of language_model_scores except the suffix tree score.
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'), ' ')
    ) AS token
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH RECURSIVE split AS (
    SELECT is_item, id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
item_windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size,
           unnest([array_to_string(words[n:n + 12], ' ')
                   FOR n IN range(1, greatest(len(words) - 11, 2))]) AS passage
    FROM split WHERE is_item AND len(words) > 0),
words AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n
    FROM split WHERE NOT is_item),
ahead AS (
    SELECT doc_id, n, list(word) OVER (
        PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 14 FOLLOWING) AS next_words
    FROM words),
windows AS (
    SELECT doc_id, n, size, array_to_string(next_words[1:size], ' ') AS passage
    FROM ahead, (SELECT DISTINCT size FROM item_windows)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, n + unnest(range(size)) AS n
    FROM windows JOIN item_windows USING (size, passage)),
openings AS (
    SELECT doc_id, n, next_words, unnest(list_distinct(
        next_words[1:1] || [next_words[1] || ' ' || word FOR word IN next_words[2:4]])) AS opening
    FROM ahead),
phrases AS (SELECT DISTINCT size, string_split(passage, ' ') AS wanted FROM item_windows),
walks AS (
    SELECT doc_id, n, next_words[1:size + 2] AS room, wanted, 0 AS used
    FROM openings JOIN phrases ON opening = array_to_string(wanted[1:2], ' ')
    UNION ALL
    SELECT doc_id, n, room, wanted[2:], used + list_position(room[used + 1:], wanted[1])
    FROM walks WHERE list_contains(room[used + 1:], wanted[1])),
near AS (
    SELECT doc_id, count(DISTINCT place) AS n_near
    FROM (SELECT doc_id, n + unnest(range(used)) AS place FROM walks WHERE len(wanted) = 0)
    GROUP BY doc_id)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT n) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
       coalesce(any_value(near.n_near), 0) AS n_near
FROM split LEFT JOIN hits ON id = hits.doc_id LEFT JOIN near ON id = near.doc_id
WHERE NOT is_item
GROUP BY id
"""

NEAREST_VECTORS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x != 0]) > 0),
pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.v, c.v) AS score
    FROM usable AS q JOIN usable AS c ON q.vec_id != c.vec_id AND len(q.v) = len(c.v)
    WHERE q.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)::INTEGER AS rank,
       vec_id, score
FROM pairs
QUALIFY rank <= 10
"""
