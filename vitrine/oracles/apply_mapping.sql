SELECT ID_estoque AS id_estoque, ID_produto AS id_produto, Produto AS produto,
    Categoria_produto AS categoria_produto, try_cast(Quantidade_em_estoque AS INTEGER) AS quantidade_em_estoque,
    try_cast(Quantidade_novos_produtos AS INTEGER) AS quantidade_novos_produtos,
    try_cast(Quantidade_vendida AS INTEGER) AS quantidade_vendida
FROM estoques_bronze
