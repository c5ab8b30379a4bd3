-- Each item's exact medians and median absolute deviations.
-- uses: live_inventory
SELECT item_code, count(*) AS row_count, median(unit_cost) AS unit_cost_median, median(quantity) AS quantity_median,
       median(total_amount) AS transaction_amount_median, mad(unit_cost) AS unit_cost_mad,
       mad(quantity) AS quantity_mad, mad(total_amount) AS transaction_amount_mad
FROM live_inventory
WHERE item_code IS NOT NULL
GROUP BY item_code
