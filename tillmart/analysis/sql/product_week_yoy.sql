SELECT
$_week_columns
FROM $compared_product_weeks AS w
