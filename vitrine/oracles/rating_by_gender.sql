, s AS (SELECT DISTINCT * FROM sales_silver)
SELECT genero_cliente, count(avaliacao) AS rated_sales,
    CASE WHEN count(avaliacao) > 0
         THEN ((200 * sum(avaliacao) + count(avaliacao)) // (2 * count(avaliacao))) / 100.0 END AS mean_rating
FROM s GROUP BY genero_cliente
