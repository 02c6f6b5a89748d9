-- uses: fee_cells, statement_rows
SELECT line_id, rule_id, doc_num, charge_type_id, charge_name, amount
FROM fee_cells JOIN statement_rows USING (line_id) LEFT JOIN charge_types USING (charge_type_id)
