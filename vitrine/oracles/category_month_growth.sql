, s AS (SELECT DISTINCT * FROM sales_silver),
g AS (SELECT categoria_produto, year(data)::INTEGER AS ano, month(data)::INTEGER AS mes,
             coalesce(sum(preco_unitario * quantidade), 0.0) AS revenue
      FROM s WHERE data IS NOT NULL GROUP BY ALL)
SELECT g.categoria_produto, g.ano, g.mes, g.revenue, p.revenue AS previous_revenue,
    CASE WHEN p.revenue <> 0 THEN g.revenue / p.revenue - 1 END AS growth
FROM g LEFT JOIN g p ON g.categoria_produto IS NOT DISTINCT FROM p.categoria_produto
    AND p.ano * 12 + p.mes = g.ano * 12 + g.mes - 1
