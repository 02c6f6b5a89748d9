SELECT date_trunc('hour', changed_at) AS hour_start, table_name, operation,
    count(DISTINCT (change_version, row_id)) AS change_count, max(change_version) AS last_version
FROM change_log
GROUP BY ALL
