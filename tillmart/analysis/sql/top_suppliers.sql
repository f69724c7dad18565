SELECT provider_id, supplier,
       (row_number() OVER (ORDER BY sales_value DESC, supplier))::INT AS list_position,
       sales_value AS value_ty
FROM $supplier_ranking
WHERE year_label = $this_year
QUALIFY list_position <= 10
