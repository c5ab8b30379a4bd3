-- Stock spend by fiscal year, period and item family, with subtotals.
-- uses: live_inventory, distinct_items, dim_date
SELECT (3 - grouping(fiscal_year) - grouping(fiscal_period) - grouping(family))::INT AS rollup_level,
       fiscal_year, fiscal_period, family AS item_family, count(*) AS txn_count, sum(total_amount) AS spend
FROM (
    SELECT fiscal_year, fiscal_period, if(i.item_code IS NULL, 'UNKNOWN', item_family) AS family, total_amount
    FROM live_inventory t
    LEFT JOIN distinct_items i ON i.item_code = t.item_code
    LEFT JOIN dim_date ON calendar_date = txn_timestamp::DATE
)
GROUP BY ROLLUP (fiscal_year, fiscal_period, family)
