SELECT * FROM social_silver ORDER BY id_social LIMIT 10
