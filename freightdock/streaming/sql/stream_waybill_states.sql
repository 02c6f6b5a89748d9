-- uses: waybill_rows
SELECT number AS doc_num, dep_station, line_id, issued_at, rtrim(doc_state, ' ') AS doc_state,
    accepted_at, arrived_at, released_at, dest_tariff,
    count(*) OVER (PARTITION BY number, dep_station) AS row_count
FROM waybill_rows
WHERE is_sound
QUALIFY row_number() OVER (
    PARTITION BY number, dep_station ORDER BY issued_at DESC NULLS LAST, line_id DESC) = 1
