SELECT regexp_replace(Data, '[0-9]', '9', 'g') AS shape, count(*) AS rows, min(Data) AS example
FROM estoques_bronze
WHERE NOT coalesce(regexp_matches(Data, '^\d{4}/\d{2}/\d{2}$') AND try_strptime(Data, '%Y/%m/%d') IS NOT NULL, false)
GROUP BY 1
