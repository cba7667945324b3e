SELECT ID_estoque, Data AS raw_date,
    CASE WHEN regexp_matches(Data, '^\d{4}/\d{2}/\d{2}$') THEN try_strptime(Data, '%Y/%m/%d')::DATE END AS data
FROM estoques_bronze
