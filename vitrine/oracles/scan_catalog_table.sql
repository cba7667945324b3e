SELECT * FROM vendas_bronze
