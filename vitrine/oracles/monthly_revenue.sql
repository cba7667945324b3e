, s AS (SELECT DISTINCT * FROM sales_silver)
SELECT year(data)::INTEGER AS ano, month(data)::INTEGER AS mes, count(*) AS sales_count,
    coalesce(sum(quantidade), 0)::BIGINT AS units, sum(preco_unitario * quantidade) AS revenue
FROM s WHERE data IS NOT NULL GROUP BY ALL
