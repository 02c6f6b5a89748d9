SELECT DISTINCT table_name, row_id, operation, change_version, run_id
FROM change_log
QUALIFY change_version = max(change_version) OVER (PARTITION BY table_name)
