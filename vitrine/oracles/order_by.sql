SELECT produto, count(*) AS posts FROM social_silver GROUP BY produto
