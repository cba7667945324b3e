SELECT * FROM sales_silver
