SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(0, 160, 5), lambda start:
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[start + 1:start + 5])::INT + 1]), '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
             max(page_id) OVER (PARTITION BY payload) AS original
      FROM pages)
