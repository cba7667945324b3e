, s AS (SELECT DISTINCT * FROM sales_silver)
SELECT isodow(data)::INTEGER AS weekday, count(*) AS sales_count, sum(preco_unitario * quantidade) AS revenue,
    count(DISTINCT data) AS active_days
FROM s WHERE data IS NOT NULL GROUP BY ALL
