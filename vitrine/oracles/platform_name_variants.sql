SELECT Plataforma AS raw_value, count(*) AS rows,
    CASE WHEN lower(trim(Plataforma)) = 'facebook' THEN 'Facebook'
         WHEN lower(trim(Plataforma)) = 'instagram' THEN 'Instagram'
         WHEN lower(trim(Plataforma)) = 'tiktok' THEN 'TikTok'
         WHEN lower(trim(Plataforma)) IN ('x (twitter)', 'twitter', 'x') THEN 'X (Twitter)' END AS suggested
FROM redes_sociais_bronze
WHERE Plataforma IS NULL OR Plataforma NOT IN ('Facebook', 'Instagram', 'TikTok', 'X (Twitter)')
GROUP BY Plataforma
