SELECT produto,
    CASE WHEN count(avaliacao) > 0
         THEN ((200 * sum(avaliacao) + count(avaliacao)) // (2 * count(avaliacao))) / 100.0 END AS media
FROM social_silver GROUP BY produto
