, s AS (SELECT DISTINCT * FROM sales_silver)
SELECT canal_venda, origem_venda, count(*) AS sales_count, sum(preco_unitario * quantidade) AS revenue,
    count(*) / sum(count(*)) OVER () AS share_of_sales
FROM s GROUP BY canal_venda, origem_venda
