SELECT plataforma, avg(avaliacao) AS media_produtos FROM social_silver GROUP BY plataforma
