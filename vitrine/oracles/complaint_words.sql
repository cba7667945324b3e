, p AS (SELECT DISTINCT id_social, produto, comentario, avaliacao <= 2 AS low FROM social_silver
       WHERE produto IS NOT NULL AND comentario IS NOT NULL AND avaliacao IN (1, 2, 4, 5)),
t AS (SELECT produto, count_if(low) AS l, count_if(NOT low) AS h FROM p GROUP BY produto),
w AS (SELECT DISTINCT id_social, produto, low,
             unnest(regexp_extract_all(lower(nfc_normalize(comentario)), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM p),
c AS (SELECT produto, word, count_if(low) AS low_posts, count_if(NOT low) AS high_posts FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY produto ORDER BY low_posts * h - high_posts * l DESC, word) AS rank
      FROM c JOIN t USING (produto) WHERE l > 0 AND h > 0 AND low_posts * h > high_posts * l)
SELECT produto, rank::INTEGER AS rank, word, low_posts::BIGINT AS low_posts, high_posts::BIGINT AS high_posts,
    low_posts / l - high_posts / h AS score FROM r WHERE rank <= 10
