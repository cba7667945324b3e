, s AS (SELECT DISTINCT * FROM sales_silver)
SELECT categoria_produto, count(*) AS sales_count, sum(preco_unitario * quantidade) AS revenue,
    sum(preco_unitario * quantidade) / sum(sum(preco_unitario * quantidade)) OVER () AS share_of_revenue
FROM s GROUP BY categoria_produto
