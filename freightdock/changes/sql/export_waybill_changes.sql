WITH changed AS (
    SELECT row_id, max(change_version) AS last_version,
        arg_max(operation, change_version) AS last_operation, bool_or(operation = 'I') AS inserted
    FROM change_log
    WHERE table_name = 'waybills' AND operation IN ('I', 'U', 'D')
        AND (changed_at IS NULL OR changed_at >= TIMESTAMP '2024-08-01')
    GROUP BY row_id
)
SELECT row_id AS waybill_id,
    CASE WHEN w.waybill_id IS NULL THEN 'D' WHEN inserted THEN 'I' ELSE 'U' END AS operation,
    last_version AS change_version, doc_num, dep_station, doc_state, arrived_at
FROM changed LEFT JOIN waybills w ON w.waybill_id = row_id AND last_operation != 'D'
