-- Each column's average precision: the mean precision at its positives.
-- uses: labelled_transactions
WITH audited AS (
    SELECT feature, unnest(['CORRUPT_QUANTITY', 'CONTEXTUAL_PRICE']) AS target
    FROM unnest(['quantity', 'unit_cost', 'transaction_amount', 'unit_cost_z_by_item', 'unit_cost_ratio_to_item',
                 'quantity_z_by_item', 'amount_per_unit', 'amount_z_by_item', 'hour_of_day', 'is_wip',
                 'item_txn_count', 'amount_if_recomputed', 'is_quantity_reliable']) names(feature)
), scores AS (
    SELECT feature, defect_type, round(abs(value)::DECIMAL(38, 8), 4) AS score
    FROM (
        SELECT *, round((quantity * unit_cost)::DECIMAL(38, 8), 2)::DOUBLE AS amount_if_recomputed,
               (quantity > 1000000)::INT AS is_quantity_reliable
        FROM labelled_transactions
    ) UNPIVOT (value FOR feature IN (
        quantity, unit_cost, transaction_amount, unit_cost_z_by_item, unit_cost_ratio_to_item, quantity_z_by_item,
        amount_per_unit, amount_z_by_item, hour_of_day, is_wip, item_txn_count, amount_if_recomputed,
        is_quantity_reliable))
), hits AS (
    SELECT feature, target,
           avg((defect_type = target)::INT) OVER (PARTITION BY feature, target ORDER BY score DESC) AS precision
    FROM scores JOIN audited USING (feature)
    QUALIFY defect_type = target
)
SELECT feature, target, (feature IN ('amount_if_recomputed', 'is_quantity_reliable'))::INT AS is_excluded,
       count(precision) AS positives, coalesce(avg(precision), 0) AS average_precision
FROM audited LEFT JOIN hits USING (feature, target)
GROUP BY ALL
