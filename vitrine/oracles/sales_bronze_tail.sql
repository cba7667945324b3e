SELECT DISTINCT * FROM vendas_bronze
WHERE ID_venda IN (SELECT DISTINCT ID_venda FROM vendas_bronze ORDER BY ID_venda DESC LIMIT 5)
