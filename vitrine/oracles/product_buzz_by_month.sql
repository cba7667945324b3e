, p AS (SELECT DISTINCT id_social, data, produto, influencia_autor, avaliacao FROM social_silver
           WHERE data IS NOT NULL AND produto IS NOT NULL)
SELECT produto, year(data)::INTEGER AS ano, month(data)::INTEGER AS mes, count(*) AS posts,
    coalesce(sum(influencia_autor), 0)::BIGINT AS reach, avg(avaliacao) AS mean_rating
FROM p GROUP BY ALL
