, s AS (SELECT DISTINCT * FROM sales_silver),
sg AS (SELECT id_produto, data, coalesce(sum(quantidade), 0) AS u FROM s WHERE id_produto IS NOT NULL AND data IS NOT NULL GROUP BY ALL),
ig AS (SELECT id_produto, data, coalesce(sum(quantidade_vendida), 0) AS u FROM (SELECT DISTINCT * FROM inventory_silver WHERE id_produto IS NOT NULL AND data IS NOT NULL) GROUP BY ALL)
SELECT coalesce(sg.id_produto, ig.id_produto) AS id_produto, coalesce(sg.data, ig.data) AS data,
    coalesce(sg.u, 0)::BIGINT AS sales_units, coalesce(ig.u, 0)::BIGINT AS inventory_units,
    (coalesce(sg.u, 0) - coalesce(ig.u, 0))::BIGINT AS difference
FROM sg FULL OUTER JOIN ig ON sg.id_produto = ig.id_produto AND sg.data = ig.data
