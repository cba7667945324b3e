SELECT id_estoque, id_produto, produto, data, horario, quantidade_em_estoque
FROM (SELECT DISTINCT * FROM inventory_silver WHERE quantidade_em_estoque <= 0)
