WITH voided AS (SELECT waybill_id FROM waybills WHERE rtrim(doc_state, ' ') = 'Испорчена')
SELECT 'waybills' AS table_name, waybill_id AS row_id, waybill_id FROM voided
UNION ALL
SELECT 'wagons', wagon_id, waybill_id FROM wagons JOIN voided USING (waybill_id)
