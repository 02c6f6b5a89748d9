-- uses: statement_rows, fee_cells
WITH latest AS (
    SELECT * FROM statement_rows
    WHERE is_sound AND is_latest
    QUALIFY row_number() OVER (PARTITION BY doc_num ORDER BY line_id DESC) = 1
), fees AS (
    SELECT line_id, charge_type_id, arg_min(amount, rule_id) AS fee FROM fee_cells GROUP BY ALL
), kept AS (
    SELECT statement_id, charge_type_id, sum(amount) AS stored_amount
    FROM statement_charges
    WHERE charge_type_id IN (
        SELECT charge_type_id FROM mapping_rules WHERE trim(src_table, ' ') = 'staged_statements')
    GROUP BY ALL
)
SELECT statement_id, charge_type_id, stored_amount,
    if(is_void, 0, coalesce(fee, 0)) AS reported_amount,
    CASE WHEN is_void THEN 'voided' WHEN reported_amount = 0 THEN 'withdrawn' ELSE 'revised'
        END AS finding
FROM statements
JOIN latest USING (doc_num)
JOIN kept USING (statement_id)
LEFT JOIN fees USING (line_id, charge_type_id)
WHERE abs(stored_amount - reported_amount) > 0.005
