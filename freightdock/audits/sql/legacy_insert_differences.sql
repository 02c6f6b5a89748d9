-- uses: legacy_waybill_insert, waybill_rows, keyed_waybills
WITH inserted AS (
    SELECT number, r.dep_station, r.issued_at, true AS is_old
    FROM legacy_waybill_insert JOIN waybill_rows r USING (line_id)
    UNION ALL
    SELECT DISTINCT number, dep_station, issued_at, false
    FROM waybill_rows ANTI JOIN keyed_waybills USING (number, dep_station)
    WHERE is_sound AND is_latest
)
SELECT number AS doc_num, dep_station,
    count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows,
    max(issued_at) FILTER (is_old) AS old_version,
    max(issued_at) FILTER (NOT is_old) AS new_version,
    CASE WHEN new_rows = 0 THEN 'only_old' WHEN old_rows = 0 THEN 'only_new'
        WHEN old_version IS DISTINCT FROM new_version THEN 'other_version'
        WHEN old_rows != new_rows THEN 'other_row_count' END AS finding
FROM inserted
GROUP BY number, dep_station
HAVING finding IS NOT NULL
