SELECT run_id, table_name, row_id, operation, change_version
FROM change_log
WHERE run_id IS NOT NULL AND operation IN ('I', 'U')
QUALIFY row_number() OVER (
    PARTITION BY run_id, table_name, row_id ORDER BY operation, change_version) = 1
