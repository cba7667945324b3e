, s AS (SELECT DISTINCT * FROM sales_silver)
SELECT hour(horario)::INTEGER AS hour, count(*) AS sales_count, sum(preco_unitario * quantidade) AS revenue
FROM s WHERE horario IS NOT NULL GROUP BY ALL
