, p AS (SELECT DISTINCT id_social, data, categoria_produto, avaliacao FROM social_silver WHERE data IS NOT NULL)
SELECT categoria_produto, year(data)::INTEGER AS ano, month(data)::INTEGER AS mes, count(*) AS posts,
    CASE WHEN count(avaliacao) > 0
         THEN ((200 * sum(avaliacao) + count(avaliacao)) // (2 * count(avaliacao))) / 100.0 END AS mean_rating
FROM p GROUP BY ALL
