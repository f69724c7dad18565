-- The product summary with the description of the product's class.
SELECT p.*, class_description
FROM $product_summary AS p
LEFT JOIN (VALUES $class_wording) AS wording(class_order, product_class, class_description)
    ON wording.class_order = p.class_order
