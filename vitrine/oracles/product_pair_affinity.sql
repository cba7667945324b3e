, b AS (SELECT DISTINCT id_cliente, id_produto FROM sales_silver WHERE id_cliente IS NOT NULL AND id_produto IS NOT NULL),
pairs AS (SELECT a.id_produto AS product_a, c.id_produto AS product_b, count(*) AS customers
          FROM b a JOIN b c ON a.id_cliente = c.id_cliente AND a.id_produto < c.id_produto GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY customers DESC, product_a, product_b) AS rank FROM pairs)
SELECT rank::INTEGER AS rank, product_a, product_b, customers FROM r WHERE rank <= 20
