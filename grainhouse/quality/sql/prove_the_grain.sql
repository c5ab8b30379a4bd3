-- Distinct raw inventory keys by date and by timestamp.
WITH complete AS (
    SELECT (company_code, trim(item_code, ' '), trim(warehouse_code, ' '), trim(cost_component_code, ' '), line_seq)
               AS others,
           txn_timestamp
    FROM inventory_cost_txn
    WHERE COLUMNS(['company_code', 'item_code', 'warehouse_code', 'cost_component_code', 'txn_timestamp', 'line_seq'])
          IS NOT NULL
)
SELECT *, source_rows - grain_date_only AS rows_lost_by_truncating,
       (20000 * (source_rows - grain_date_only) + source_rows) // nullif(2 * source_rows, 0) / 100
           AS pct_lost_by_truncating,
       source_rows - grain_with_timestamp AS genuine_source_duplicates,
       CASE WHEN source_rows = grain_with_timestamp THEN 'Timestamp belongs in the grain. Source is unique with it.'
            WHEN grain_with_timestamp > grain_date_only
            THEN 'Timestamp belongs in the grain. Residual rows are genuine source duplicates -- investigate upstream, do not deduplicate silently.'
            ELSE 'Neither candidate key is unique. The grain needs another column.' END AS verdict
FROM (
    SELECT (SELECT count(*) FROM inventory_cost_txn) AS source_rows,
           count(DISTINCT (others, txn_timestamp::DATE)) AS grain_date_only,
           count(DISTINCT (others, txn_timestamp)) AS grain_with_timestamp
    FROM complete
)
