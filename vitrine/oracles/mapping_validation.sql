, m AS (
SELECT 'sales' AS table_name, 'ID_venda' AS source_column, 'bigint' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'vendas_bronze' AND column_name = 'ID_venda') AS found_type
UNION ALL
SELECT 'sales' AS table_name, 'Dia' AS source_column, 'bigint' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'vendas_bronze' AND column_name = 'Dia') AS found_type
UNION ALL
SELECT 'sales' AS table_name, 'Mes' AS source_column, 'bigint' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'vendas_bronze' AND column_name = 'Mes') AS found_type
UNION ALL
SELECT 'sales' AS table_name, 'Ano' AS source_column, 'bigint' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'vendas_bronze' AND column_name = 'Ano') AS found_type
UNION ALL
SELECT 'sales' AS table_name, 'Horario' AS source_column, 'string' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'vendas_bronze' AND column_name = 'Horario') AS found_type
UNION ALL
SELECT 'sales' AS table_name, 'Canal_venda' AS source_column, 'string' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'vendas_bronze' AND column_name = 'Canal_venda') AS found_type
UNION ALL
SELECT 'sales' AS table_name, 'Origem_venda' AS source_column, 'string' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'vendas_bronze' AND column_name = 'Origem_venda') AS found_type
UNION ALL
SELECT 'sales' AS table_name, 'ID_produto' AS source_column, 'bigint' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'vendas_bronze' AND column_name = 'ID_produto') AS found_type
UNION ALL
SELECT 'sales' AS table_name, 'Produto' AS source_column, 'string' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'vendas_bronze' AND column_name = 'Produto') AS found_type
UNION ALL
SELECT 'sales' AS table_name, 'Categoria_produto' AS source_column, 'string' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'vendas_bronze' AND column_name = 'Categoria_produto') AS found_type
UNION ALL
SELECT 'sales' AS table_name, 'Preco_unitario' AS source_column, 'double' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'vendas_bronze' AND column_name = 'Preco_unitario') AS found_type
UNION ALL
SELECT 'sales' AS table_name, 'Quantidade' AS source_column, 'bigint' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'vendas_bronze' AND column_name = 'Quantidade') AS found_type
UNION ALL
SELECT 'sales' AS table_name, 'Metodo_pagamento' AS source_column, 'string' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'vendas_bronze' AND column_name = 'Metodo_pagamento') AS found_type
UNION ALL
SELECT 'sales' AS table_name, 'ID_cliente' AS source_column, 'bigint' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'vendas_bronze' AND column_name = 'ID_cliente') AS found_type
UNION ALL
SELECT 'sales' AS table_name, 'Nome_cliente' AS source_column, 'string' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'vendas_bronze' AND column_name = 'Nome_cliente') AS found_type
UNION ALL
SELECT 'sales' AS table_name, 'Genero_cliente' AS source_column, 'string' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'vendas_bronze' AND column_name = 'Genero_cliente') AS found_type
UNION ALL
SELECT 'sales' AS table_name, 'Idade_cliente' AS source_column, 'bigint' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'vendas_bronze' AND column_name = 'Idade_cliente') AS found_type
UNION ALL
SELECT 'sales' AS table_name, 'Cidade_cliente' AS source_column, 'string' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'vendas_bronze' AND column_name = 'Cidade_cliente') AS found_type
UNION ALL
SELECT 'sales' AS table_name, 'UF_cliente' AS source_column, 'string' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'vendas_bronze' AND column_name = 'UF_cliente') AS found_type
UNION ALL
SELECT 'sales' AS table_name, 'Regiao_cliente' AS source_column, 'string' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'vendas_bronze' AND column_name = 'Regiao_cliente') AS found_type
UNION ALL
SELECT 'sales' AS table_name, 'Avaliacao' AS source_column, 'bigint' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'vendas_bronze' AND column_name = 'Avaliacao') AS found_type
UNION ALL
SELECT 'inventory' AS table_name, 'ID_estoque' AS source_column, 'bigint' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'estoques_bronze' AND column_name = 'ID_estoque') AS found_type
UNION ALL
SELECT 'inventory' AS table_name, 'ID_produto' AS source_column, 'bigint' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'estoques_bronze' AND column_name = 'ID_produto') AS found_type
UNION ALL
SELECT 'inventory' AS table_name, 'Produto' AS source_column, 'string' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'estoques_bronze' AND column_name = 'Produto') AS found_type
UNION ALL
SELECT 'inventory' AS table_name, 'Categoria_produto' AS source_column, 'string' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'estoques_bronze' AND column_name = 'Categoria_produto') AS found_type
UNION ALL
SELECT 'inventory' AS table_name, 'Data' AS source_column, 'string' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'estoques_bronze' AND column_name = 'Data') AS found_type
UNION ALL
SELECT 'inventory' AS table_name, 'Horario' AS source_column, 'string' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'estoques_bronze' AND column_name = 'Horario') AS found_type
UNION ALL
SELECT 'inventory' AS table_name, 'Quantidade_em_estoque' AS source_column, 'bigint' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'estoques_bronze' AND column_name = 'Quantidade_em_estoque') AS found_type
UNION ALL
SELECT 'inventory' AS table_name, 'Quantidade_novos_produtos' AS source_column, 'bigint' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'estoques_bronze' AND column_name = 'Quantidade_novos_produtos') AS found_type
UNION ALL
SELECT 'inventory' AS table_name, 'Quantidade_vendida' AS source_column, 'bigint' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'estoques_bronze' AND column_name = 'Quantidade_vendida') AS found_type
UNION ALL
SELECT 'social' AS table_name, 'ID_social' AS source_column, 'bigint' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'redes_sociais_bronze' AND column_name = 'ID_social') AS found_type
UNION ALL
SELECT 'social' AS table_name, 'Data' AS source_column, 'string' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'redes_sociais_bronze' AND column_name = 'Data') AS found_type
UNION ALL
SELECT 'social' AS table_name, 'Influencia_autor' AS source_column, 'bigint' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'redes_sociais_bronze' AND column_name = 'Influencia_autor') AS found_type
UNION ALL
SELECT 'social' AS table_name, 'Plataforma' AS source_column, 'string' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'redes_sociais_bronze' AND column_name = 'Plataforma') AS found_type
UNION ALL
SELECT 'social' AS table_name, 'Nome_produto' AS source_column, 'string' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'redes_sociais_bronze' AND column_name = 'Nome_produto') AS found_type
UNION ALL
SELECT 'social' AS table_name, 'Categoria_produto' AS source_column, 'string' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'redes_sociais_bronze' AND column_name = 'Categoria_produto') AS found_type
UNION ALL
SELECT 'social' AS table_name, 'Comentario' AS source_column, 'string' AS expected_type, (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END FROM information_schema.columns WHERE table_name = 'redes_sociais_bronze' AND column_name = 'Comentario') AS found_type)
SELECT table_name, source_column, expected_type, found_type, CASE WHEN found_type IS NULL THEN 'missing' WHEN found_type <> expected_type THEN 'type_mismatch' ELSE 'ok' END AS status FROM m
