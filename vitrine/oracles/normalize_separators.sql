SELECT ID_estoque, Produto AS raw_product, replace(Produto, '_', ' ') AS produto FROM estoques_bronze
