SELECT id, name FROM product
