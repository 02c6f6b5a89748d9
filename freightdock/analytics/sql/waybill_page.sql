SELECT row_number() OVER (ORDER BY issued_at DESC NULLS LAST, waybill_id) - 1 AS position,
    waybill_id, doc_num, dep_station, doc_state, issued_at
FROM waybills
QUALIFY "position" - count(*) OVER () // 2 BETWEEN 0 AND 79
