, p AS (SELECT DISTINCT id_social, comentario FROM social_silver WHERE comentario IS NOT NULL),
w AS (SELECT id_social, unnest(regexp_extract_all(lower(nfc_normalize(comentario)), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM p)
SELECT word, count(*) AS occurrences, count(DISTINCT id_social) AS posts FROM w GROUP BY word
