, s AS (SELECT DISTINCT * FROM sales_silver)
SELECT id_produto, count(*) AS sales_count, min(preco_unitario) AS min_price, max(preco_unitario) AS max_price,
    avg(preco_unitario) AS mean_price, stddev_pop(preco_unitario) AS stddev_price,
    count_if(preco_unitario <= 0) AS non_positive
FROM s WHERE id_produto IS NOT NULL AND preco_unitario IS NOT NULL GROUP BY id_produto
