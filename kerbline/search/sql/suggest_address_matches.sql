-- DuckDB counts edits in bytes, so each pair of texts is first recoded to one byte per character.
WITH
known AS (
    SELECT left(place, -17) AS suggestion FROM places WHERE suffix(place, ', LOS ANGELES, CA')),
pairs AS (
    SELECT typed, suggestion, list_distinct(string_split(typed || suggestion, '')) AS alphabet
    FROM (SELECT DISTINCT typed FROM requests WHERE error IS NOT NULL AND typed <> ''), known
    WHERE abs(length(typed) - length(suggestion)) <= 2 AND levenshtein(typed, suggestion) <= 8),
recoded AS (
    SELECT typed, suggestion, array_to_string(alphabet, '') AS letters,
           array_to_string(list_transform(alphabet, lambda letter, n: chr(n::INT)), '') AS codes
    FROM pairs),
options AS (
    SELECT typed, suggestion, 'spelling' AS reason, 3 AS turn,
           levenshtein(translate(typed, letters, codes), translate(suggestion, letters, codes))::INT AS edits
    FROM recoded
    WHERE edits <= 2
    UNION ALL
    SELECT typed, suggestion, 'street_type', turn, NULL
    FROM requests, (VALUES (' ST', 1), (' AVE', 2)) AS endings(ending, turn), known
    WHERE typed <> '' AND suggestion = typed || ending)
SELECT request_id, suggestion, coalesce(reason, 'none') AS reason, edits
FROM requests LEFT JOIN options USING (typed)
WHERE error IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY turn, edits, suggestion) = 1
