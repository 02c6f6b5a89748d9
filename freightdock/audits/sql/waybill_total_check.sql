WITH kept AS (
    SELECT waybill_id, wagon_num, load_kg FROM wagons
    WHERE wagon_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY waybill_id, wagon_num ORDER BY wagon_id DESC) = 1
)
SELECT waybill_id, wagon_count, count(wagon_num) AS stored_wagons,
    weight_kg, coalesce(sum(load_kg), 0)::BIGINT AS stored_kg,
    coalesce(wagon_count != stored_wagons, false) AS count_differs,
    coalesce(weight_kg != stored_kg, false) AS weight_differs
FROM waybills LEFT JOIN kept USING (waybill_id)
GROUP BY waybill_id, wagon_count, weight_kg
HAVING count_differs OR weight_differs
