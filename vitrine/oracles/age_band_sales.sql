, s AS (SELECT DISTINCT * FROM sales_silver)
SELECT (floor(idade_cliente / 10) * 10)::INTEGER AS age_band, count(*) AS sales_count,
    sum(preco_unitario * quantidade) AS revenue, avg(avaliacao) AS mean_rating
FROM s GROUP BY ALL
