, p AS (SELECT DISTINCT id_social, data, plataforma, influencia_autor FROM social_silver WHERE data IS NOT NULL)
SELECT data, plataforma, count(*) AS posts, coalesce(sum(influencia_autor), 0)::BIGINT AS reach FROM p GROUP BY ALL
