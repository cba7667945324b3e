, off AS (SELECT Produto AS raw_value, count(*) AS rows,
                    list_sort(list_distinct(list(ID_produto) FILTER (WHERE ID_produto IS NOT NULL))) AS product_ids
             FROM vendas_bronze
             WHERE Produto IS NULL OR Produto NOT IN (SELECT Produto FROM produtos WHERE Produto IS NOT NULL)
             GROUP BY Produto)
SELECT raw_value, rows, coalesce(product_ids, []) AS product_ids,
    (SELECT min(Produto) FROM produtos WHERE lower(trim(Produto)) = lower(trim(raw_value))) AS catalogue_match
FROM off
