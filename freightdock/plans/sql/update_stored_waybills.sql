-- uses: waybill_rows, keyed_waybills
WITH newest AS (
    SELECT * FROM waybill_rows
    WHERE is_sound
    QUALIFY row_number() OVER (
        PARTITION BY number, dep_station ORDER BY issued_at DESC NULLS LAST, line_id DESC) = 1
)
SELECT waybill_id, line_id, w.doc_state AS old_state,
    n.doc_state, n.accepted_at, n.arrived_at, n.released_at, n.dest_tariff,
    concat_ws(',',
        if(rtrim(w.doc_state, ' ') IS DISTINCT FROM rtrim(n.doc_state, ' '), 'doc_state', NULL),
        if(w.accepted_at IS DISTINCT FROM n.accepted_at, 'accepted_at', NULL),
        if(w.arrived_at IS DISTINCT FROM n.arrived_at, 'arrived_at', NULL),
        if(w.released_at IS DISTINCT FROM n.released_at, 'released_at', NULL),
        if(w.dest_tariff IS DISTINCT FROM n.dest_tariff, 'dest_tariff', NULL)) AS changed_columns
FROM keyed_waybills w JOIN newest n USING (number, dep_station)
