-- The staged fee cells that charge something.
-- uses: staged_cells
SELECT line_id, rule_id, charge_type_id, as_double AS amount
FROM staged_cells
JOIN mapping_rules ON trim(src_table, ' ') = table_name AND trim(src_field, ' ') = column_name
WHERE table_name = 'staged_statements' AND charge_type_id IS NOT NULL
    AND as_double IS NOT NULL AND rtrim(cell, ' ') != '0'
