SELECT *, count(*) OVER charge - 1 AS rows_removed
FROM statement_charges
WHERE statement_id IS NOT NULL AND charge_type_id IS NOT NULL
WINDOW charge AS (PARTITION BY statement_id, charge_type_id)
QUALIFY charge_id = min(charge_id) FILTER (amount IS NOT NULL) OVER charge
UNION ALL
SELECT *, 0
FROM statement_charges
WHERE (statement_id IS NULL OR charge_type_id IS NULL) AND amount IS NOT NULL
