-- Typed staged waybill rows; `number` is doc_num as it compares. All of them are one report.
-- uses: staged_cells
WITH typed AS (
    SELECT line_id,
        max(as_text) FILTER (column_name = 'doc_num') AS doc_num,
        max(as_int) FILTER (column_name = 'dep_station') AS dep_station,
        max(as_time) FILTER (column_name = 'issued_at') AS issued_at,
        max(as_bigint) FILTER (column_name = 'source_id') AS source_id,
        max(as_text) FILTER (column_name = 'doc_state') AS doc_state,
        max(as_int) FILTER (column_name = 'wagon_count') AS wagon_count,
        max(as_time) FILTER (column_name = 'accepted_at') AS accepted_at,
        max(as_time) FILTER (column_name = 'arrived_at') AS arrived_at,
        max(as_time) FILTER (column_name = 'released_at') AS released_at,
        max(as_time) FILTER (column_name = 'due_at') AS due_at,
        max(as_bigint) FILTER (column_name = 'request_num') AS request_num,
        max(as_int) FILTER (column_name = 'consignor_code') AS consignor_code,
        max(as_text) FILTER (column_name = 'consignor') AS consignor,
        max(as_int) FILTER (column_name = 'consignee_code') AS consignee_code,
        max(as_text) FILTER (column_name = 'consignee') AS consignee,
        max(as_int) FILTER (column_name = 'dest_station') AS dest_station,
        max(as_int) FILTER (column_name = 'cargo_code') AS cargo_code,
        max(as_int) FILTER (column_name = 'weight_kg') AS weight_kg,
        max(as_decimal) FILTER (column_name = 'dep_account') AS dep_account,
        max(as_double) FILTER (column_name = 'dep_tariff') AS dep_tariff,
        max(as_double) FILTER (column_name = 'dep_vat') AS dep_vat,
        max(as_decimal) FILTER (column_name = 'dest_account') AS dest_account,
        max(as_double) FILTER (column_name = 'dest_tariff') AS dest_tariff,
        max(as_double) FILTER (column_name = 'dest_vat') AS dest_vat,
        max(as_int) FILTER (column_name = 'wagon_num') AS wagon_num,
        max(as_int) FILTER (column_name = 'load_kg') AS load_kg,
        max(as_int) FILTER (column_name = 'own_type') AS own_type,
        max(as_int) FILTER (column_name = 'owner_code') AS owner_code,
        max(as_text) FILTER (column_name = 'owner_name') AS owner_name,
        max(as_flag) FILTER (column_name = 'resale') AS resale,
        (count(*) FILTER (is_bad))::INTEGER AS bad_cells
    FROM staged_cells
    WHERE table_name = 'staged_waybills'
    GROUP BY line_id
), keyed AS (
    SELECT typed.*, batch_id, staged_at, nullif(rtrim(typed.doc_num, ' '), '') AS number
    FROM typed JOIN staged_waybills USING (line_id)
)
SELECT *,
    number IS NOT NULL AND dep_station IS NOT NULL AND bad_cells = 0 AS is_sound,
    number IS NOT NULL
        AND issued_at IS NOT DISTINCT FROM max(issued_at) OVER (PARTITION BY number) AS is_latest
FROM keyed
