, s AS (SELECT DISTINCT * FROM sales_silver),
d AS (SELECT data, coalesce(sum(preco_unitario * quantidade), 0.0) AS day_revenue FROM s WHERE data IS NOT NULL GROUP BY data)
SELECT data, day_revenue, sum(day_revenue) OVER (ORDER BY data ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM d
