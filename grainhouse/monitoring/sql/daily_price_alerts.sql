-- Each day's 20 highest price scores, with ties.
-- uses: contextual_features
SELECT txn_date, (rank() OVER (PARTITION BY txn_date ORDER BY price_score DESC))::INT AS alert_rank, company_key,
       item_code, warehouse_code, cost_component_code, txn_timestamp, line_seq, unit_cost, unit_cost_ratio_to_item,
       price_score
FROM (
    SELECT *, txn_timestamp::DATE AS txn_date, round(abs(unit_cost_z_by_item), 4) AS price_score
    FROM contextual_features
)
WHERE txn_date IS NOT NULL AND price_score > 0
QUALIFY alert_rank <= 20
