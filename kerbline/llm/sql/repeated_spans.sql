WITH
texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes FROM documents),
repeats AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, bytes, unnest(range(n_bytes - 399)) AS start FROM texts)
    QUALIFY count(*) OVER (PARTITION BY md5_number(bytes[start + 1:start + 400])) > 1),
gaps AS (
    SELECT doc_id, lag(start + 400) OVER (PARTITION BY doc_id ORDER BY start) AS since, start AS until, is_end
    FROM (SELECT *, false AS is_end FROM repeats UNION ALL SELECT doc_id, n_bytes, true FROM texts)),
remainders AS (
    SELECT doc_id, n_bytes, count(*) FILTER (NOT is_end AND (since IS NULL OR since < until)) AS n_spans,
           unhex(string_agg(if(coalesce(since, 0) < until, hex(bytes[coalesce(since, 0) + 1:until]), ''), ''
                            ORDER BY until)) AS kept
    FROM gaps JOIN texts USING (doc_id)
    GROUP BY ALL),
worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
repeated_runs AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, words, unnest(range(len(words) - 49)) AS start FROM worded)
    QUALIFY count(*) OVER (PARTITION BY md5_number(array_to_string(words[start + 1:start + 50], ' '))) > 1),
passages AS (
    SELECT doc_id, sum(least(coalesce(step, 50), 50)) AS n_passage_words,
           count(*) FILTER (step IS NULL OR step > 50) AS n_passages
    FROM (SELECT doc_id, start - lag(start) OVER (PARTITION BY doc_id ORDER BY start) AS step FROM repeated_runs)
    GROUP BY ALL)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans, sha256(kept) AS kept_sha256,
       coalesce(n_passage_words, 0)::BIGINT AS n_passage_words, coalesce(n_passages, 0) AS n_passages
FROM remainders LEFT JOIN passages USING (doc_id)
