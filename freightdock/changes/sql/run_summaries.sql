WITH steps AS (
    SELECT run_id, table_name, operation, count(*) AS n, min(change_version) AS first_version
    FROM (SELECT DISTINCT * FROM change_log)
    WHERE run_id IS NOT NULL AND operation IN ('I', 'U')
    GROUP BY ALL
)
SELECT run_id, count(*)::INTEGER AS step_count,
    sum(if(operation = 'I', n, 0))::BIGINT AS inserted,
    sum(if(operation = 'U', n, 0))::BIGINT AS updated,
    string_agg(
        if(operation = 'I', format('Добавлено {} записей в таблицу {}.', n, table_name),
            format('Обновлено {} записей в таблице {}.', n, table_name)),
        ' ' ORDER BY first_version, table_name, operation) AS summary
FROM steps
GROUP BY run_id
