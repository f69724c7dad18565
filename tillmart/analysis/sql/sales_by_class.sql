SELECT provider_id, product_class, class_order, count(*) AS n_products,
       sum(product_value)::DECIMAL(28, 4) AS value_ty,
       value_ty::DOUBLE / nullif(sum(value_ty) OVER (PARTITION BY provider_id), 0) AS value_share
FROM (SELECT unnest([provider_id, 'ALL']) AS provider_id, product_class, class_order,
             value_ty AS product_value
      FROM $product_classification JOIN $dim_product USING (product_id))
GROUP BY provider_id, product_class, class_order
