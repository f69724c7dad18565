WITH graded AS (
    SELECT *, CASE WHEN value_rank <= ceil($high_dependency_share * n_ranked) THEN 1
                   WHEN value_rank <= ceil($medium_dependency_share * n_ranked) THEN 2
                   ELSE 3 END AS dependency_order
    FROM $supplier_ranks
    WHERE year_label = $this_year
)
SELECT provider_id, supplier, n_ranked AS n_suppliers, value_rank AS supplier_rank,
       value_share AS supplier_share, cumulative_share AS supplier_cumulative_share,
       CASE dependency_order WHEN 1 THEN 'Alta' WHEN 2 THEN 'Media' ELSE 'Baja' END AS dependency,
       dependency_order
FROM graded
