SELECT ID_venda, try_cast(Quantidade AS INTEGER) AS quantidade, try_cast(Idade_cliente AS INTEGER) AS idade_cliente,
    try_cast(Avaliacao AS INTEGER) AS avaliacao FROM vendas_bronze
