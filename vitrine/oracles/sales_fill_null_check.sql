SELECT * FROM (VALUES
 ('id_venda', 'ID_venda', (SELECT count_if(ID_venda IS NULL) FROM vendas_bronze), (SELECT count_if(id_venda IS NULL) FROM sales_silver)),
 ('data', 'Ano, Mes, Dia', (SELECT count_if(Ano IS NULL OR Mes IS NULL OR Dia IS NULL) FROM vendas_bronze), (SELECT count_if(data IS NULL) FROM sales_silver)),
 ('horario', 'Horario', (SELECT count_if(Horario IS NULL) FROM vendas_bronze), (SELECT count_if(horario IS NULL) FROM sales_silver)),
 ('canal_venda', 'Canal_venda', (SELECT count_if(Canal_venda IS NULL) FROM vendas_bronze), (SELECT count_if(canal_venda IS NULL) FROM sales_silver)),
 ('origem_venda', 'Origem_venda', (SELECT count_if(Origem_venda IS NULL) FROM vendas_bronze), (SELECT count_if(origem_venda IS NULL) FROM sales_silver)),
 ('id_produto', 'ID_produto', (SELECT count_if(ID_produto IS NULL) FROM vendas_bronze), (SELECT count_if(id_produto IS NULL) FROM sales_silver)),
 ('produto', 'Produto', (SELECT count_if(Produto IS NULL) FROM vendas_bronze), (SELECT count_if(produto IS NULL) FROM sales_silver)),
 ('categoria_produto', 'Categoria_produto', (SELECT count_if(Categoria_produto IS NULL) FROM vendas_bronze), (SELECT count_if(categoria_produto IS NULL) FROM sales_silver)),
 ('preco_unitario', 'Preco_unitario', (SELECT count_if(Preco_unitario IS NULL) FROM vendas_bronze), (SELECT count_if(preco_unitario IS NULL) FROM sales_silver)),
 ('quantidade', 'Quantidade', (SELECT count_if(Quantidade IS NULL) FROM vendas_bronze), (SELECT count_if(quantidade IS NULL) FROM sales_silver)),
 ('metodo_pagamento', 'Metodo_pagamento', (SELECT count_if(Metodo_pagamento IS NULL) FROM vendas_bronze), (SELECT count_if(metodo_pagamento IS NULL) FROM sales_silver)),
 ('id_cliente', 'ID_cliente', (SELECT count_if(ID_cliente IS NULL) FROM vendas_bronze), (SELECT count_if(id_cliente IS NULL) FROM sales_silver)),
 ('nome_cliente', 'Nome_cliente', (SELECT count_if(Nome_cliente IS NULL) FROM vendas_bronze), (SELECT count_if(nome_cliente IS NULL) FROM sales_silver)),
 ('genero_cliente', 'Genero_cliente', (SELECT count_if(Genero_cliente IS NULL) FROM vendas_bronze), (SELECT count_if(genero_cliente IS NULL) FROM sales_silver)),
 ('idade_cliente', 'Idade_cliente', (SELECT count_if(Idade_cliente IS NULL) FROM vendas_bronze), (SELECT count_if(idade_cliente IS NULL) FROM sales_silver)),
 ('cidade_cliente', 'Cidade_cliente', (SELECT count_if(Cidade_cliente IS NULL) FROM vendas_bronze), (SELECT count_if(cidade_cliente IS NULL) FROM sales_silver)),
 ('uf_cliente', 'UF_cliente', (SELECT count_if(UF_cliente IS NULL) FROM vendas_bronze), (SELECT count_if(uf_cliente IS NULL) FROM sales_silver)),
 ('regiao_cliente', 'Regiao_cliente', (SELECT count_if(Regiao_cliente IS NULL) FROM vendas_bronze), (SELECT count_if(regiao_cliente IS NULL) FROM sales_silver)),
 ('avaliacao', 'Avaliacao', (SELECT count_if(Avaliacao IS NULL) FROM vendas_bronze), (SELECT count_if(avaliacao IS NULL) FROM sales_silver))
) AS t(column_name, source_column, raw_null_count, silver_null_count)
