SELECT DISTINCT * FROM sales_silver
