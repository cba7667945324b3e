SELECT v.ID_venda, v.Produto, v.Categoria_produto AS raw_category,
    coalesce(v.Categoria_produto, p.Categoria) AS filled_category
FROM vendas_bronze v LEFT JOIN product_categories p ON v.Produto = p.Produto
