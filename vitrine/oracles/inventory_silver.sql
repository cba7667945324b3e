SELECT * FROM inventory_silver
