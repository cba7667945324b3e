, p AS (SELECT DISTINCT id_social, produto, avaliacao FROM social_silver)
SELECT produto, count(*) AS posts, count(avaliacao) AS rated, avg(avaliacao) AS mean_rating,
    CASE WHEN count(avaliacao) > 0 THEN count_if(avaliacao IN (4, 5)) / count(avaliacao) END AS positive_share
FROM p GROUP BY produto
