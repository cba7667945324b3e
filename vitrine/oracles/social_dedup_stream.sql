SELECT DISTINCT * FROM social_silver
