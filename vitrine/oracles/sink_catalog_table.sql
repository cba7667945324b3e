SELECT * FROM social_silver
