, s AS (SELECT DISTINCT * FROM sales_silver)
SELECT uf_cliente, count(*) AS sales_count, count(DISTINCT id_cliente) AS customers,
    sum(preco_unitario * quantidade) AS revenue,
    sum(preco_unitario * quantidade) / sum(sum(preco_unitario * quantidade)) OVER () AS share_of_revenue
FROM s GROUP BY uf_cliente
