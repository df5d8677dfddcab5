WITH
names AS (
    SELECT *, list_transform(regexp_extract_all(place, '[\p{L}\p{N}]+'), lambda word: upper(word)) AS words
    FROM (SELECT left(place, -length(', LOS ANGELES, CA')) AS place, 'address' AS place_kind
          FROM places WHERE place LIKE '%, LOS ANGELES, CA'
          UNION SELECT regexp_replace(trim(regexp_replace(upper(blockface), '[ \t\r\n]+', ' ', 'g'), ' '),
                                      '^[0-9]+ ', ''), 'street'
          FROM meter_inventory)),
questions AS (
    SELECT reply_id, ' ' || upper(array_to_string(regexp_extract_all(question, '[\p{L}\p{N}]+'), ' ')) || ' ' AS line,
           'one|two|three|four|five|six|seven|eight|nine|ten|eleven|twelve|thirteen|fourteen|fifteen|sixteen'
           || '|seventeen|eighteen|nineteen|twenty' AS spelled,
           '(\d{1,3}(?:,\d{3})+|\d+|' || spelled || ')\s+' AS number, ' ' || lower(question) || ' ' AS text,
           regexp_extract(text, '[^\pL\pN]' || number || '(spots?|spaces?|streets|blocks)[^\pL\pN]', 1) AS results,
           regexp_extract(text, '[^\pL\pN]within\s+' || number || '(m|meters|metres)[^\pL\pN]', 1) AS radius
    FROM chat_replies),
mentions AS (
    SELECT reply_id, place, place_kind, instr(line, ' ' || array_to_string(words, ' ') || ' ') AS found_at
    FROM questions, names
    WHERE len(words) > 0 AND found_at > 0
    QUALIFY row_number() OVER (PARTITION BY reply_id ORDER BY len(words) DESC, found_at, place_kind, place) = 1)
SELECT reply_id, place, place_kind,
       coalesce(TRY_CAST(replace(results, ',', '') AS BIGINT), list_position(split(spelled, '|'), results))
           AS max_results,
       coalesce(TRY_CAST(replace(radius, ',', '') AS BIGINT), list_position(split(spelled, '|'), radius))
           AS radius_meters
FROM questions LEFT JOIN mentions USING (reply_id)
