WITH stored_columns (stored_table, id_column, column_name, column_type) AS (
    SELECT 'waybills', 'waybill_id', column_name, column_type FROM (DESCRIBE waybills)
    UNION ALL
    SELECT 'wagons', 'wagon_id', column_name, column_type FROM (DESCRIBE wagons)
    UNION ALL
    SELECT 'statements', 'statement_id', column_name, column_type FROM (DESCRIBE statements)
    UNION ALL
    SELECT 'statement_charges', 'charge_id', column_name, column_type
    FROM (DESCRIBE statement_charges)
    UNION ALL
    SELECT 'charge_cards', 'card_id', column_name, column_type FROM (DESCRIBE charge_cards)
    UNION ALL
    SELECT 'transport_requests', 'request_id', column_name, column_type
    FROM (DESCRIBE transport_requests)
), rules AS (
    SELECT rule_id, charge_type_id,
        coalesce(trim(COLUMNS('^(.*_table|.*_field)$'), ' '), '') AS '\1'
    FROM mapping_rules
)
SELECT rule_id, src_table, src_field, dst_table, dst_field, parent_table,
    CASE WHEN dst_table NOT IN (SELECT stored_table FROM stored_columns) THEN 'unknown_table'
        WHEN column_name IS NULL THEN 'unknown_column' ELSE 'ok' END AS outcome,
    CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS target_type,
    CASE WHEN column_type = 'VARCHAR' THEN if(dst_field IN ('creator', 'editor'), 50, 255)
        END AS max_length,
    (SELECT min(id_column) FROM stored_columns p WHERE p.stored_table = parent_table) AS parent_key,
    charge_name
FROM rules
LEFT JOIN stored_columns ON stored_table = dst_table AND column_name = dst_field
LEFT JOIN charge_types USING (charge_type_id)
