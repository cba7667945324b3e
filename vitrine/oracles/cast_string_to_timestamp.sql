SELECT b.ID_venda, b.Horario AS raw_time, s.data, s.horario FROM vendas_bronze b
    POSITIONAL JOIN (SELECT data, horario FROM sales_silver) s
