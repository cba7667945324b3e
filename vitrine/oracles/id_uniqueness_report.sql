, u AS (
    SELECT 'sales_silver' AS table_name, 'id_venda' AS id_column, id_venda AS id, count(*) AS n FROM sales_silver GROUP BY id_venda
    UNION ALL SELECT 'inventory_silver', 'id_estoque', id_estoque, count(*) FROM inventory_silver GROUP BY id_estoque
    UNION ALL SELECT 'social_silver', 'id_social', id_social, count(*) FROM social_silver GROUP BY id_social)
SELECT table_name, id_column, sum(n)::BIGINT AS rows, count(id) AS distinct_ids, count_if(id IS NOT NULL AND n = 1) AS single_ids,
    count_if(id IS NOT NULL AND n = 1) / nullif(sum(n) FILTER (WHERE id IS NOT NULL), 0) AS uniqueness
FROM u GROUP BY table_name, id_column
