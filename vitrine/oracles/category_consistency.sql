, c AS (
    SELECT 'sales' AS source, s.id_produto, s.categoria_produto AS observed_category
    FROM sales_silver s JOIN produtos p ON s.id_produto = p.ID_produto
    WHERE s.categoria_produto IS NOT NULL AND s.categoria_produto <> p.Categoria_produto
    UNION ALL
    SELECT 'inventory', i.id_produto, i.categoria_produto
    FROM inventory_silver i JOIN produtos p ON i.id_produto = p.ID_produto
    WHERE i.categoria_produto IS NOT NULL AND i.categoria_produto <> p.Categoria_produto
    UNION ALL
    SELECT 'social', p.ID_produto, o.categoria_produto
    FROM social_silver o JOIN produtos p ON o.produto = p.Produto
    WHERE o.categoria_produto IS NOT NULL AND o.categoria_produto <> p.Categoria_produto)
SELECT source, id_produto, observed_category, count(*) AS rows FROM c GROUP BY ALL
