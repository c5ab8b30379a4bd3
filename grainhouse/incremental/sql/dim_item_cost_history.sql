-- The versions of each item's standard cost.
-- uses: item_saves
WITH opening AS (
    SELECT item_code, standard_cost, changed_at FROM item_saves
    WINDOW saves AS (PARTITION BY item_code ORDER BY changed_at NULLS FIRST)
    QUALIFY row_number() OVER saves = 1 OR standard_cost IS DISTINCT FROM lag(standard_cost) OVER saves
)
SELECT item_code, (row_number() OVER versions)::INT AS version_no, standard_cost, changed_at AS valid_from,
       lead(changed_at) OVER versions AS valid_to, (valid_to IS NULL)::INT AS is_current
FROM opening
WINDOW versions AS (PARTITION BY item_code ORDER BY changed_at NULLS FIRST)
