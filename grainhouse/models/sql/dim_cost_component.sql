-- Kinds of cost and the unknown member. A rank stands in for the hashed key.
-- uses: stg_cost_components
SELECT dense_rank() OVER (ORDER BY cost_component_code) AS cost_component_key, * FROM stg_cost_components
UNION ALL
SELECT -1, 'UNKNOWN', 'Unknown component'
