-- For a mapping that leads each staged cell to the column of its name.
-- uses: waybill_rows
SELECT * EXCLUDE (batch_id, staged_at, number, is_sound, is_latest)
FROM waybill_rows
