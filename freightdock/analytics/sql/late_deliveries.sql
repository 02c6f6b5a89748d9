-- uses: waybills_in_force
SELECT waybill_id, doc_num, consignor_code, dep_station, dest_station, dep_tariff,
    arrived_at IS NOT NULL AS arrived,
    (coalesce(arrived_at::DATE, DATE '2024-09-01') - due_at::DATE)::INTEGER AS days_late
FROM waybills_in_force
WHERE accepted_at IS NOT NULL AND days_late > 0
