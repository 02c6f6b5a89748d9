-- uses: waybill_rows, keyed_waybills
WITH offered AS (
    SELECT DISTINCT number, dep_station, wagon_num FROM waybill_rows WHERE is_sound AND is_latest
), touched AS (
    SELECT 'U' AS operation, waybill_id, number, dep_station
    FROM keyed_waybills
    SEMI JOIN (SELECT * FROM waybill_rows WHERE is_sound) USING (number, dep_station)
    UNION ALL
    SELECT DISTINCT 'I', NULL, number, dep_station
    FROM offered ANTI JOIN keyed_waybills USING (number, dep_station)
)
SELECT 'waybills' AS table_name, operation, waybill_id AS old_id, number AS doc_num, dep_station,
    NULL::INTEGER AS wagon_num
FROM touched
UNION ALL
SELECT 'wagons', 'I', waybill_id, number, dep_station, wagon_num
FROM touched
JOIN offered USING (number, dep_station)
ANTI JOIN wagons USING (waybill_id, wagon_num)
WHERE wagon_num IS NOT NULL
