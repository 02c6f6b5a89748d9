SELECT waybill_id, wagon_id, doc_num, dep_station, dest_station, doc_state, wagon_num, load_kg,
    wagons.owner_name, count(wagon_id) OVER (PARTITION BY waybill_id) AS wagon_rows
FROM waybills LEFT JOIN wagons USING (waybill_id)
