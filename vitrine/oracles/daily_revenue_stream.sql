, s AS (SELECT DISTINCT * FROM sales_silver)
SELECT data, count(*) AS sales_count, sum(preco_unitario * quantidade) AS revenue FROM s WHERE data IS NOT NULL GROUP BY data
