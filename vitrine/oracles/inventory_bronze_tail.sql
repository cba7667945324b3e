SELECT DISTINCT * FROM estoques_bronze
WHERE ID_estoque IN (SELECT DISTINCT ID_estoque FROM estoques_bronze ORDER BY ID_estoque DESC LIMIT 5)
