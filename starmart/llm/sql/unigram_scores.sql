-- DuckDB has no CRC-32, so this expects the documents to come with their held_out flag.
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, held_out,
           list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), '') AS tokens
    FROM documents
), counted AS (
    SELECT *, count(*) FILTER (NOT held_out) OVER (PARTITION BY token) AS seen
    FROM (SELECT row_id, doc_id, held_out, unnest(tokens) AS token FROM split)
), totals AS (
    SELECT count(*) AS tokens, count(DISTINCT token) AS types FROM counted WHERE NOT held_out
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (seen > 0) AS n_known,
       (SELECT tokens FROM totals) AS train_tokens,
       sum(log10((seen + 1) / (SELECT tokens + types + 1 FROM totals))) AS base_score
FROM counted
GROUP BY row_id, doc_id, held_out
