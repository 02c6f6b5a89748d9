-- uses: waybill_rows, keyed_waybills
WITH reported AS (
    SELECT waybill_id, wagon_num, line_id, load_kg AS reported_kg
    FROM keyed_waybills JOIN waybill_rows USING (number, dep_station)
    WHERE is_sound AND is_latest
    QUALIFY row_number() OVER (PARTITION BY waybill_id, wagon_num ORDER BY line_id DESC) = 1
), kept AS (
    SELECT waybill_id, wagon_num, wagon_id, load_kg AS stored_kg
    FROM wagons SEMI JOIN reported USING (waybill_id)
    QUALIFY row_number() OVER (PARTITION BY waybill_id, wagon_num ORDER BY wagon_id DESC) = 1
)
SELECT waybill_id, wagon_num, CASE
        WHEN line_id IS NULL THEN 'only_stored'
        WHEN wagon_id IS NULL THEN 'only_reported'
        WHEN stored_kg IS DISTINCT FROM reported_kg THEN 'load_differs' END AS finding,
    stored_kg, reported_kg
FROM kept FULL JOIN reported USING (waybill_id, wagon_num)
WHERE wagon_num IS NOT NULL AND finding IS NOT NULL
