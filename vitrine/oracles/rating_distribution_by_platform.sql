, p AS (SELECT DISTINCT id_social, plataforma, avaliacao FROM social_silver)
SELECT plataforma, avaliacao, count(*) AS posts,
    count(*) / sum(count(*)) OVER (PARTITION BY plataforma) AS share
FROM p GROUP BY plataforma, avaliacao
