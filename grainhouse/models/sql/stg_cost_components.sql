-- The cost component master, trimmed.
SELECT nullif(trim(cost_component_code, ' '), '') AS cost_component_code,
       nullif(trim(description, ' '), '') AS cost_component_name
FROM cost_component_master
