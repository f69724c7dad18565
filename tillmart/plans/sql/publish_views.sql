WITH totals(view_name, n_rows, total_value) AS (
    SELECT 'sales_base', count(*), sum(actual_value) FROM $sales_base
    UNION ALL SELECT 'product_ranking', count(*), sum(sales_value) FROM $product_ranking
    UNION ALL SELECT 'supplier_ranking', count(*), sum(sales_value) FROM $supplier_ranking
    UNION ALL SELECT 'product_rank_movement', count(*), sum(sales_value) FROM $product_rank_movement
    UNION ALL SELECT 'supplier_rank_movement', count(*), sum(sales_value)
              FROM $supplier_rank_movement
    UNION ALL SELECT 'product_week_yoy_classified', count(*), sum(sales_value)
              FROM $product_week_yoy_classified
    UNION ALL SELECT 'category_week_yoy', count(*), sum(sales_value) FROM $category_week_yoy
    UNION ALL SELECT 'product_classification', count(*), sum(value_ty) FROM $product_classification
    UNION ALL SELECT 'product_detail', count(*), sum(sales_value) FROM $product_detail
    UNION ALL SELECT 'supplier_detail', count(*), sum(sales_value) FROM $supplier_detail
    UNION ALL SELECT 'forecast_detail', count(*), sum(sales_value) FROM $forecast_detail
    UNION ALL SELECT 'scenario_summary', count(*), sum(total_value_ny) FROM $scenario_summary
)
SELECT view_name, n_rows, total_value::DECIMAL(28, 4) AS total_value FROM totals
