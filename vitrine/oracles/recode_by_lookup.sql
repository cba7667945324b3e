SELECT v.ID_venda, v.UF_cliente AS raw_state, s.UF AS state_code
FROM vendas_bronze v LEFT JOIN state_codes s ON v.UF_cliente = s.Nome_estado
