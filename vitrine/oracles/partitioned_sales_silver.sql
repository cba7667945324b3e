SELECT year(data)::INTEGER AS ano, month(data)::INTEGER AS mes, count(*) AS row_count
FROM sales_silver GROUP BY ALL
