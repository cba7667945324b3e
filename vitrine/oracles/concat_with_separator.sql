SELECT ID_venda, concat_ws('-', Ano, Mes, Dia) AS date_text FROM vendas_bronze
