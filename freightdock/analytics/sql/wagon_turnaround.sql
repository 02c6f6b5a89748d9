-- uses: waybills_in_force
SELECT wagon_num, waybill_id, row_number() OVER trips AS trip_no,
    lead(waybill_id) OVER trips AS next_waybill_id,
    (epoch_us(lead(accepted_at) OVER trips) - epoch_us(arrived_at)) / 3.6e9 AS idle_hours,
    idle_hours < 0 AS overlapping, lead(dep_station) OVER trips = dest_station AS same_station
FROM waybills_in_force JOIN (SELECT DISTINCT waybill_id, wagon_num FROM wagons) USING (waybill_id)
WHERE accepted_at IS NOT NULL AND wagon_num IS NOT NULL
WINDOW trips AS (PARTITION BY wagon_num ORDER BY accepted_at, waybill_id)
