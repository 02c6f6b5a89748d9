-- The first stored waybill of each key, unless it is void.
-- uses: keyed_waybills
SELECT * FROM keyed_waybills
QUALIFY (number IS NULL OR dep_station IS NULL
        OR waybill_id = min(waybill_id) OVER (PARTITION BY number, dep_station))
    AND rtrim(doc_state, ' ') IS DISTINCT FROM 'Испорчена'
