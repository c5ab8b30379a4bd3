-- Labels, rows and price ratios per defect class.
-- uses: labelled_transactions
SELECT defect_type, coalesce(label_rows, 0) AS label_rows, coalesce(row_count, 0) AS row_count,
       mean_ratio, median_ratio, max_ratio
FROM (SELECT defect_type, count(*) AS label_rows FROM defect_labels GROUP BY ALL)
FULL JOIN (
    SELECT defect_type, count(*) AS row_count, avg(unit_cost_ratio_to_item) AS mean_ratio,
           median(unit_cost_ratio_to_item) AS median_ratio, max(unit_cost_ratio_to_item) AS max_ratio
    FROM labelled_transactions GROUP BY ALL
) USING (defect_type)
