SELECT * FROM $product_movement
