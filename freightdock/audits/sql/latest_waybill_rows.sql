-- uses: waybill_rows
SELECT line_id, number AS doc_num, dep_station, issued_at, wagon_num
FROM waybill_rows
WHERE is_latest
