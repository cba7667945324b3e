SELECT plataforma, count(*) AS posts, count(avaliacao) AS rated, avg(avaliacao) AS mean_rating
FROM social_silver GROUP BY plataforma
