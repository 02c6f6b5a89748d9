-- uses: keyed_waybills
WITH documents (table_name, row_id, number, station) AS (
    SELECT 'waybills', waybill_id, number, dep_station FROM keyed_waybills
    UNION ALL SELECT 'statements', statement_id, doc_num::VARCHAR, 0 FROM statements
    UNION ALL SELECT 'charge_cards', card_id, doc_num::VARCHAR, 0 FROM charge_cards
    UNION ALL SELECT 'transport_requests', request_id, doc_num::VARCHAR, 0 FROM transport_requests
), children (table_name, row_id, parent_id, own_key, has_parent) AS (
    SELECT 'wagons', wagon_id, waybill_id, wagon_num,
        waybill_id IN (SELECT waybill_id FROM waybills)
    FROM wagons
    UNION ALL
    SELECT 'statement_charges', charge_id, statement_id, charge_type_id,
        statement_id IN (SELECT statement_id FROM statements)
    FROM statement_charges
)
SELECT table_name, row_id, 'null_key' AS problem FROM documents
WHERE number IS NULL OR station IS NULL
UNION ALL
SELECT table_name, row_id, 'repeated_key' FROM documents
WHERE number IS NOT NULL AND station IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, number, station ORDER BY row_id) > 1
UNION ALL
SELECT table_name, row_id, 'no_parent' FROM children WHERE has_parent IS NOT TRUE
UNION ALL
SELECT table_name, row_id, 'null_key' FROM children WHERE own_key IS NULL
UNION ALL
SELECT table_name, row_id, 'repeated_key' FROM children
WHERE parent_id IS NOT NULL AND own_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, parent_id, own_key ORDER BY row_id) > 1
UNION ALL
SELECT 'statement_charges', charge_id, 'unknown_type'
FROM statement_charges ANTI JOIN charge_types USING (charge_type_id)
WHERE charge_type_id IS NOT NULL
