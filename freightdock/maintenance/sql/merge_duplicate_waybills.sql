-- uses: keyed_waybills
WITH survivors AS (
    SELECT waybill_id, if(number IS NULL OR dep_station IS NULL, waybill_id,
        min(waybill_id) OVER (PARTITION BY number, dep_station)) AS survivor_id
    FROM keyed_waybills
), merged AS (
    SELECT survivor_id, count(DISTINCT waybill_id) - 1 AS merged_rows,
        count(wagon_num) - count(DISTINCT wagon_num) AS wagons_removed,
        count(wagon_id) - wagons_removed AS wagon_rows
    FROM survivors LEFT JOIN wagons USING (waybill_id)
    GROUP BY survivor_id
)
SELECT waybill_id, doc_num, dep_station, merged_rows, wagon_rows, wagons_removed
FROM waybills JOIN merged ON survivor_id = waybill_id
