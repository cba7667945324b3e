, s AS (SELECT DISTINCT * FROM sales_silver)
SELECT id_cliente, count(*) AS sales_count, coalesce(sum(quantidade), 0)::BIGINT AS units,
    sum(preco_unitario * quantidade) AS revenue, min(data) AS first_purchase, max(data) AS last_purchase,
    avg(avaliacao) AS mean_rating
FROM s WHERE id_cliente IS NOT NULL GROUP BY id_cliente
