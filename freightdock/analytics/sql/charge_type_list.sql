SELECT charge_type_id, charge_name,
    (row_number() OVER (ORDER BY charge_name NULLS FIRST, charge_type_id))::INTEGER AS position,
    count(charge_id) AS charge_rows
FROM charge_types LEFT JOIN statement_charges USING (charge_type_id)
GROUP BY charge_type_id, charge_name
