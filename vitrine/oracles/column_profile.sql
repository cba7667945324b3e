SELECT 'sales_bronze' AS table_name, 1::INTEGER AS position, 'ID_venda' AS column_name, 'bigint' AS data_type, count("ID_venda") AS non_null_count, count(*) AS row_count FROM vendas_bronze
UNION ALL
SELECT 'sales_bronze' AS table_name, 2::INTEGER AS position, 'Dia' AS column_name, 'bigint' AS data_type, count("Dia") AS non_null_count, count(*) AS row_count FROM vendas_bronze
UNION ALL
SELECT 'sales_bronze' AS table_name, 3::INTEGER AS position, 'Mes' AS column_name, 'bigint' AS data_type, count("Mes") AS non_null_count, count(*) AS row_count FROM vendas_bronze
UNION ALL
SELECT 'sales_bronze' AS table_name, 4::INTEGER AS position, 'Ano' AS column_name, 'bigint' AS data_type, count("Ano") AS non_null_count, count(*) AS row_count FROM vendas_bronze
UNION ALL
SELECT 'sales_bronze' AS table_name, 5::INTEGER AS position, 'Horario' AS column_name, 'string' AS data_type, count("Horario") AS non_null_count, count(*) AS row_count FROM vendas_bronze
UNION ALL
SELECT 'sales_bronze' AS table_name, 6::INTEGER AS position, 'Canal_venda' AS column_name, 'string' AS data_type, count("Canal_venda") AS non_null_count, count(*) AS row_count FROM vendas_bronze
UNION ALL
SELECT 'sales_bronze' AS table_name, 7::INTEGER AS position, 'Origem_venda' AS column_name, 'string' AS data_type, count("Origem_venda") AS non_null_count, count(*) AS row_count FROM vendas_bronze
UNION ALL
SELECT 'sales_bronze' AS table_name, 8::INTEGER AS position, 'ID_produto' AS column_name, 'bigint' AS data_type, count("ID_produto") AS non_null_count, count(*) AS row_count FROM vendas_bronze
UNION ALL
SELECT 'sales_bronze' AS table_name, 9::INTEGER AS position, 'Produto' AS column_name, 'string' AS data_type, count("Produto") AS non_null_count, count(*) AS row_count FROM vendas_bronze
UNION ALL
SELECT 'sales_bronze' AS table_name, 10::INTEGER AS position, 'Categoria_produto' AS column_name, 'string' AS data_type, count("Categoria_produto") AS non_null_count, count(*) AS row_count FROM vendas_bronze
UNION ALL
SELECT 'sales_bronze' AS table_name, 11::INTEGER AS position, 'Preco_unitario' AS column_name, 'double' AS data_type, count("Preco_unitario") AS non_null_count, count(*) AS row_count FROM vendas_bronze
UNION ALL
SELECT 'sales_bronze' AS table_name, 12::INTEGER AS position, 'Quantidade' AS column_name, 'bigint' AS data_type, count("Quantidade") AS non_null_count, count(*) AS row_count FROM vendas_bronze
UNION ALL
SELECT 'sales_bronze' AS table_name, 13::INTEGER AS position, 'Metodo_pagamento' AS column_name, 'string' AS data_type, count("Metodo_pagamento") AS non_null_count, count(*) AS row_count FROM vendas_bronze
UNION ALL
SELECT 'sales_bronze' AS table_name, 14::INTEGER AS position, 'ID_cliente' AS column_name, 'bigint' AS data_type, count("ID_cliente") AS non_null_count, count(*) AS row_count FROM vendas_bronze
UNION ALL
SELECT 'sales_bronze' AS table_name, 15::INTEGER AS position, 'Nome_cliente' AS column_name, 'string' AS data_type, count("Nome_cliente") AS non_null_count, count(*) AS row_count FROM vendas_bronze
UNION ALL
SELECT 'sales_bronze' AS table_name, 16::INTEGER AS position, 'Genero_cliente' AS column_name, 'string' AS data_type, count("Genero_cliente") AS non_null_count, count(*) AS row_count FROM vendas_bronze
UNION ALL
SELECT 'sales_bronze' AS table_name, 17::INTEGER AS position, 'Idade_cliente' AS column_name, 'bigint' AS data_type, count("Idade_cliente") AS non_null_count, count(*) AS row_count FROM vendas_bronze
UNION ALL
SELECT 'sales_bronze' AS table_name, 18::INTEGER AS position, 'Cidade_cliente' AS column_name, 'string' AS data_type, count("Cidade_cliente") AS non_null_count, count(*) AS row_count FROM vendas_bronze
UNION ALL
SELECT 'sales_bronze' AS table_name, 19::INTEGER AS position, 'UF_cliente' AS column_name, 'string' AS data_type, count("UF_cliente") AS non_null_count, count(*) AS row_count FROM vendas_bronze
UNION ALL
SELECT 'sales_bronze' AS table_name, 20::INTEGER AS position, 'Regiao_cliente' AS column_name, 'string' AS data_type, count("Regiao_cliente") AS non_null_count, count(*) AS row_count FROM vendas_bronze
UNION ALL
SELECT 'sales_bronze' AS table_name, 21::INTEGER AS position, 'Avaliacao' AS column_name, 'bigint' AS data_type, count("Avaliacao") AS non_null_count, count(*) AS row_count FROM vendas_bronze
UNION ALL
SELECT 'inventory_bronze' AS table_name, 1::INTEGER AS position, 'ID_estoque' AS column_name, 'bigint' AS data_type, count("ID_estoque") AS non_null_count, count(*) AS row_count FROM estoques_bronze
UNION ALL
SELECT 'inventory_bronze' AS table_name, 2::INTEGER AS position, 'ID_produto' AS column_name, 'bigint' AS data_type, count("ID_produto") AS non_null_count, count(*) AS row_count FROM estoques_bronze
UNION ALL
SELECT 'inventory_bronze' AS table_name, 3::INTEGER AS position, 'Produto' AS column_name, 'string' AS data_type, count("Produto") AS non_null_count, count(*) AS row_count FROM estoques_bronze
UNION ALL
SELECT 'inventory_bronze' AS table_name, 4::INTEGER AS position, 'Categoria_produto' AS column_name, 'string' AS data_type, count("Categoria_produto") AS non_null_count, count(*) AS row_count FROM estoques_bronze
UNION ALL
SELECT 'inventory_bronze' AS table_name, 5::INTEGER AS position, 'Data' AS column_name, 'string' AS data_type, count("Data") AS non_null_count, count(*) AS row_count FROM estoques_bronze
UNION ALL
SELECT 'inventory_bronze' AS table_name, 6::INTEGER AS position, 'Horario' AS column_name, 'string' AS data_type, count("Horario") AS non_null_count, count(*) AS row_count FROM estoques_bronze
UNION ALL
SELECT 'inventory_bronze' AS table_name, 7::INTEGER AS position, 'Quantidade_em_estoque' AS column_name, 'bigint' AS data_type, count("Quantidade_em_estoque") AS non_null_count, count(*) AS row_count FROM estoques_bronze
UNION ALL
SELECT 'inventory_bronze' AS table_name, 8::INTEGER AS position, 'Quantidade_novos_produtos' AS column_name, 'bigint' AS data_type, count("Quantidade_novos_produtos") AS non_null_count, count(*) AS row_count FROM estoques_bronze
UNION ALL
SELECT 'inventory_bronze' AS table_name, 9::INTEGER AS position, 'Quantidade_vendida' AS column_name, 'bigint' AS data_type, count("Quantidade_vendida") AS non_null_count, count(*) AS row_count FROM estoques_bronze
UNION ALL
SELECT 'social_bronze' AS table_name, 1::INTEGER AS position, 'ID_social' AS column_name, 'bigint' AS data_type, count("ID_social") AS non_null_count, count(*) AS row_count FROM redes_sociais_bronze
UNION ALL
SELECT 'social_bronze' AS table_name, 2::INTEGER AS position, 'Data' AS column_name, 'string' AS data_type, count("Data") AS non_null_count, count(*) AS row_count FROM redes_sociais_bronze
UNION ALL
SELECT 'social_bronze' AS table_name, 3::INTEGER AS position, 'Influencia_autor' AS column_name, 'bigint' AS data_type, count("Influencia_autor") AS non_null_count, count(*) AS row_count FROM redes_sociais_bronze
UNION ALL
SELECT 'social_bronze' AS table_name, 4::INTEGER AS position, 'Plataforma' AS column_name, 'string' AS data_type, count("Plataforma") AS non_null_count, count(*) AS row_count FROM redes_sociais_bronze
UNION ALL
SELECT 'social_bronze' AS table_name, 5::INTEGER AS position, 'Nome_produto' AS column_name, 'string' AS data_type, count("Nome_produto") AS non_null_count, count(*) AS row_count FROM redes_sociais_bronze
UNION ALL
SELECT 'social_bronze' AS table_name, 6::INTEGER AS position, 'Categoria_produto' AS column_name, 'string' AS data_type, count("Categoria_produto") AS non_null_count, count(*) AS row_count FROM redes_sociais_bronze
UNION ALL
SELECT 'social_bronze' AS table_name, 7::INTEGER AS position, 'Comentario' AS column_name, 'string' AS data_type, count("Comentario") AS non_null_count, count(*) AS row_count FROM redes_sociais_bronze
UNION ALL
SELECT 'sales_silver', 1::INTEGER, 'id_venda', 'bigint', count("id_venda"), count(*) FROM sales_silver
UNION ALL
SELECT 'sales_silver', 2::INTEGER, 'data', 'date', count("data"), count(*) FROM sales_silver
UNION ALL
SELECT 'sales_silver', 3::INTEGER, 'horario', 'timestamp_ntz', count("horario"), count(*) FROM sales_silver
UNION ALL
SELECT 'sales_silver', 4::INTEGER, 'canal_venda', 'string', count("canal_venda"), count(*) FROM sales_silver
UNION ALL
SELECT 'sales_silver', 5::INTEGER, 'origem_venda', 'string', count("origem_venda"), count(*) FROM sales_silver
UNION ALL
SELECT 'sales_silver', 6::INTEGER, 'id_produto', 'bigint', count("id_produto"), count(*) FROM sales_silver
UNION ALL
SELECT 'sales_silver', 7::INTEGER, 'produto', 'string', count("produto"), count(*) FROM sales_silver
UNION ALL
SELECT 'sales_silver', 8::INTEGER, 'categoria_produto', 'string', count("categoria_produto"), count(*) FROM sales_silver
UNION ALL
SELECT 'sales_silver', 9::INTEGER, 'preco_unitario', 'double', count("preco_unitario"), count(*) FROM sales_silver
UNION ALL
SELECT 'sales_silver', 10::INTEGER, 'quantidade', 'int', count("quantidade"), count(*) FROM sales_silver
UNION ALL
SELECT 'sales_silver', 11::INTEGER, 'metodo_pagamento', 'string', count("metodo_pagamento"), count(*) FROM sales_silver
UNION ALL
SELECT 'sales_silver', 12::INTEGER, 'id_cliente', 'bigint', count("id_cliente"), count(*) FROM sales_silver
UNION ALL
SELECT 'sales_silver', 13::INTEGER, 'nome_cliente', 'string', count("nome_cliente"), count(*) FROM sales_silver
UNION ALL
SELECT 'sales_silver', 14::INTEGER, 'genero_cliente', 'string', count("genero_cliente"), count(*) FROM sales_silver
UNION ALL
SELECT 'sales_silver', 15::INTEGER, 'idade_cliente', 'int', count("idade_cliente"), count(*) FROM sales_silver
UNION ALL
SELECT 'sales_silver', 16::INTEGER, 'cidade_cliente', 'string', count("cidade_cliente"), count(*) FROM sales_silver
UNION ALL
SELECT 'sales_silver', 17::INTEGER, 'uf_cliente', 'string', count("uf_cliente"), count(*) FROM sales_silver
UNION ALL
SELECT 'sales_silver', 18::INTEGER, 'regiao_cliente', 'string', count("regiao_cliente"), count(*) FROM sales_silver
UNION ALL
SELECT 'sales_silver', 19::INTEGER, 'avaliacao', 'int', count("avaliacao"), count(*) FROM sales_silver
UNION ALL
SELECT 'inventory_silver', 1::INTEGER, 'id_estoque', 'bigint', count("id_estoque"), count(*) FROM inventory_silver
UNION ALL
SELECT 'inventory_silver', 2::INTEGER, 'id_produto', 'bigint', count("id_produto"), count(*) FROM inventory_silver
UNION ALL
SELECT 'inventory_silver', 3::INTEGER, 'produto', 'string', count("produto"), count(*) FROM inventory_silver
UNION ALL
SELECT 'inventory_silver', 4::INTEGER, 'categoria_produto', 'string', count("categoria_produto"), count(*) FROM inventory_silver
UNION ALL
SELECT 'inventory_silver', 5::INTEGER, 'data', 'date', count("data"), count(*) FROM inventory_silver
UNION ALL
SELECT 'inventory_silver', 6::INTEGER, 'horario', 'timestamp_ntz', count("horario"), count(*) FROM inventory_silver
UNION ALL
SELECT 'inventory_silver', 7::INTEGER, 'quantidade_em_estoque', 'int', count("quantidade_em_estoque"), count(*) FROM inventory_silver
UNION ALL
SELECT 'inventory_silver', 8::INTEGER, 'quantidade_novos_produtos', 'int', count("quantidade_novos_produtos"), count(*) FROM inventory_silver
UNION ALL
SELECT 'inventory_silver', 9::INTEGER, 'quantidade_vendida', 'int', count("quantidade_vendida"), count(*) FROM inventory_silver
UNION ALL
SELECT 'social_silver', 1::INTEGER, 'id_social', 'bigint', count("id_social"), count(*) FROM social_silver
UNION ALL
SELECT 'social_silver', 2::INTEGER, 'data', 'date', count("data"), count(*) FROM social_silver
UNION ALL
SELECT 'social_silver', 3::INTEGER, 'influencia_autor', 'int', count("influencia_autor"), count(*) FROM social_silver
UNION ALL
SELECT 'social_silver', 4::INTEGER, 'plataforma', 'string', count("plataforma"), count(*) FROM social_silver
UNION ALL
SELECT 'social_silver', 5::INTEGER, 'produto', 'string', count("produto"), count(*) FROM social_silver
UNION ALL
SELECT 'social_silver', 6::INTEGER, 'categoria_produto', 'string', count("categoria_produto"), count(*) FROM social_silver
UNION ALL
SELECT 'social_silver', 7::INTEGER, 'avaliacao', 'int', count("avaliacao"), count(*) FROM social_silver
UNION ALL
SELECT 'social_silver', 8::INTEGER, 'comentario', 'string', count("comentario"), count(*) FROM social_silver
