-- uses: waybills_in_force
WITH requests AS (
    SELECT * FROM transport_requests
    QUALIFY (doc_num IS NULL OR request_id = min(request_id) OVER (PARTITION BY doc_num))
        AND rtrim(doc_state, ' ') IS DISTINCT FROM 'Испорчен'
)
SELECT request_id, r.doc_num, planned_wagons, planned_kg, count(waybill_id) AS waybill_count,
    coalesce(sum(wagon_count), 0)::BIGINT AS shipped_wagons,
    coalesce(sum(weight_kg), 0)::BIGINT AS shipped_kg,
    CASE WHEN planned_wagons > 0 THEN shipped_wagons / planned_wagons END AS fulfilment
FROM requests r LEFT JOIN waybills_in_force ON request_num = r.doc_num AND accepted_at IS NOT NULL
GROUP BY request_id, r.doc_num, planned_wagons, planned_kg
