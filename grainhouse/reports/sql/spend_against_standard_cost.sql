-- Amounts paid per company and item against standard cost.
-- uses: live_inventory, distinct_items
SELECT company_key, item_code, standard_cost, count(*) AS txn_count, sum(quantity) AS total_quantity,
       sum(total_amount) AS actual_amount, total_quantity * standard_cost AS standard_amount,
       actual_amount / standard_amount AS cost_ratio
FROM live_inventory JOIN distinct_items USING (item_code)
WHERE total_amount IS NOT NULL AND quantity > 0 AND quantity <= 1000000 AND standard_cost > 0
GROUP BY company_key, item_code, standard_cost
