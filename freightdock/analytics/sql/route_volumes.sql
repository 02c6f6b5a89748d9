-- uses: waybills_in_force
WITH loads AS (SELECT waybill_id, count(*) AS n, sum(load_kg) AS kg FROM wagons GROUP BY waybill_id)
SELECT date_trunc('month', issued_at)::DATE AS month_start, dep_station, dest_station,
    count(*) AS waybill_count, coalesce(sum(n), 0)::BIGINT AS wagon_rows,
    coalesce(sum(kg), 0)::BIGINT AS load_kg,
    coalesce(sum(dep_tariff), 0) + coalesce(sum(dest_tariff), 0) AS tariff
FROM waybills_in_force LEFT JOIN loads USING (waybill_id)
GROUP BY ALL
