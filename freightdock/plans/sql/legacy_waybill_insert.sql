-- uses: waybill_rows, keyed_waybills
WITH latest_as_text AS (
    SELECT line_id
    FROM staged_waybills
    WHERE doc_num IS NOT NULL AND issued_at IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY rtrim(doc_num, ' ') ORDER BY rtrim(issued_at, ' ') DESC) = 1
), bad AS (
    SELECT line_id
    FROM staged_cells
    WHERE table_name = 'staged_waybills' AND is_bad AND column_name
        NOT IN ('wagon_num', 'load_kg', 'own_type', 'owner_code', 'owner_name', 'resale')
)
SELECT line_id, doc_num, dep_station, issued_at, source_id, doc_state, dest_vat
FROM waybill_rows
SEMI JOIN latest_as_text USING (line_id)
ANTI JOIN bad USING (line_id)
ANTI JOIN keyed_waybills USING (number, dep_station)
