-- Each distinct label with the transactions that it fits.
WITH prepared AS (
    SELECT {company_key: company_code, item_code: nullif(trim(item_code, ' '), ''),
            warehouse_code: nullif(trim(warehouse_code, ' '), ''),
            cost_component_code: nullif(trim(cost_component_code, ' '), ''), line_seq: line_seq,
            quantity: round(coalesce(quantity, 0)::DECIMAL(38, 8), 3)::DOUBLE,
            unit_cost: round(coalesce(unit_cost, 0)::DECIMAL(38, 8), 4)::DOUBLE} AS matched_on,
           defect_type, is_deleted, is_label
    FROM (SELECT *, true AS is_label FROM defect_labels UNION ALL BY NAME SELECT *, false AS is_label FROM inventory_cost_txn)
), labels AS (
    SELECT matched_on, defect_type, count(*) AS label_rows FROM prepared WHERE is_label GROUP BY ALL
), fits AS (
    SELECT matched_on, (count(DISTINCT defect_type) > 1)::INT AS is_disputed,
           count(*) FILTER (is_deleted = 0) AS live_rows,
           count(*) FILTER (NOT is_label AND is_deleted IS DISTINCT FROM 0) AS other_rows
    FROM prepared
    GROUP BY ALL
)
SELECT unnest(matched_on), defect_type, label_rows, is_disputed, live_rows, other_rows,
       CASE WHEN live_rows = 1 THEN 'MATCHED' WHEN live_rows > 1 THEN 'AMBIGUOUS'
            WHEN other_rows > 0 THEN 'NOT_LIVE' ELSE 'UNMATCHED' END AS status
FROM labels JOIN fits USING (matched_on)
