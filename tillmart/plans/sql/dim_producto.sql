SELECT * FROM $product_price
