, s AS (SELECT DISTINCT * FROM sales_silver WHERE id_cliente IS NOT NULL),
v_nome_cliente AS (SELECT id_cliente, nome_cliente, row_number() OVER (PARTITION BY id_cliente ORDER BY count(*) DESC, nome_cliente) AS k,
      count(*) OVER (PARTITION BY id_cliente) AS different FROM s WHERE nome_cliente IS NOT NULL GROUP BY id_cliente, nome_cliente),
v_genero_cliente AS (SELECT id_cliente, genero_cliente, row_number() OVER (PARTITION BY id_cliente ORDER BY count(*) DESC, genero_cliente) AS k,
      count(*) OVER (PARTITION BY id_cliente) AS different FROM s WHERE genero_cliente IS NOT NULL GROUP BY id_cliente, genero_cliente),
v_idade_cliente AS (SELECT id_cliente, idade_cliente, row_number() OVER (PARTITION BY id_cliente ORDER BY count(*) DESC, idade_cliente) AS k,
      count(*) OVER (PARTITION BY id_cliente) AS different FROM s WHERE idade_cliente IS NOT NULL GROUP BY id_cliente, idade_cliente),
v_cidade_cliente AS (SELECT id_cliente, cidade_cliente, row_number() OVER (PARTITION BY id_cliente ORDER BY count(*) DESC, cidade_cliente) AS k,
      count(*) OVER (PARTITION BY id_cliente) AS different FROM s WHERE cidade_cliente IS NOT NULL GROUP BY id_cliente, cidade_cliente),
v_uf_cliente AS (SELECT id_cliente, uf_cliente, row_number() OVER (PARTITION BY id_cliente ORDER BY count(*) DESC, uf_cliente) AS k,
      count(*) OVER (PARTITION BY id_cliente) AS different FROM s WHERE uf_cliente IS NOT NULL GROUP BY id_cliente, uf_cliente),
v_regiao_cliente AS (SELECT id_cliente, regiao_cliente, row_number() OVER (PARTITION BY id_cliente ORDER BY count(*) DESC, regiao_cliente) AS k,
      count(*) OVER (PARTITION BY id_cliente) AS different FROM s WHERE regiao_cliente IS NOT NULL GROUP BY id_cliente, regiao_cliente)
SELECT c.id_cliente, nome_cliente, genero_cliente, idade_cliente, cidade_cliente, uf_cliente, regiao_cliente,
    list_filter([CASE WHEN v_cidade_cliente.different > 1 THEN 'cidade_cliente' END,
        CASE WHEN v_genero_cliente.different > 1 THEN 'genero_cliente' END,
        CASE WHEN v_idade_cliente.different > 1 THEN 'idade_cliente' END,
        CASE WHEN v_nome_cliente.different > 1 THEN 'nome_cliente' END,
        CASE WHEN v_regiao_cliente.different > 1 THEN 'regiao_cliente' END,
        CASE WHEN v_uf_cliente.different > 1 THEN 'uf_cliente' END], lambda x: x IS NOT NULL) AS conflicting
FROM (SELECT DISTINCT id_cliente FROM s) c
    LEFT JOIN v_nome_cliente ON v_nome_cliente.id_cliente = c.id_cliente AND v_nome_cliente.k = 1
    LEFT JOIN v_genero_cliente ON v_genero_cliente.id_cliente = c.id_cliente AND v_genero_cliente.k = 1
    LEFT JOIN v_idade_cliente ON v_idade_cliente.id_cliente = c.id_cliente AND v_idade_cliente.k = 1
    LEFT JOIN v_cidade_cliente ON v_cidade_cliente.id_cliente = c.id_cliente AND v_cidade_cliente.k = 1
    LEFT JOIN v_uf_cliente ON v_uf_cliente.id_cliente = c.id_cliente AND v_uf_cliente.k = 1
    LEFT JOIN v_regiao_cliente ON v_regiao_cliente.id_cliente = c.id_cliente AND v_regiao_cliente.k = 1
