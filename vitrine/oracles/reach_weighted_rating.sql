, p AS (SELECT DISTINCT id_social, produto, avaliacao, influencia_autor FROM social_silver WHERE produto IS NOT NULL)
SELECT produto, avg(avaliacao) AS plain_mean,
    CASE WHEN sum(CASE WHEN avaliacao IS NOT NULL THEN influencia_autor END) <> 0
         THEN sum(avaliacao::BIGINT * influencia_autor) / sum(CASE WHEN avaliacao IS NOT NULL THEN influencia_autor END) END AS weighted_mean,
    sum(CASE WHEN avaliacao IS NOT NULL THEN influencia_autor END)::BIGINT AS total_reach
FROM p GROUP BY produto
