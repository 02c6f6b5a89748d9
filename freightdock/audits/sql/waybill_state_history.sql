-- uses: waybill_rows
WITH states AS (
    SELECT number, dep_station, batch_id, staged_at, rtrim(doc_state, ' ') AS doc_state
    FROM waybill_rows
    WHERE is_sound
    QUALIFY row_number() OVER (PARTITION BY number, dep_station, batch_id
        ORDER BY issued_at DESC NULLS LAST, line_id DESC) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY number, dep_station ORDER BY batch_id)
        - row_number() OVER (PARTITION BY number, dep_station, doc_state ORDER BY batch_id)
        AS island
    FROM states
), periods AS (
    SELECT number, dep_station, doc_state, min(batch_id) AS from_batch,
        arg_min(staged_at, batch_id) AS valid_from, count(*) AS batch_count
    FROM islands
    GROUP BY number, dep_station, doc_state, island
)
SELECT number AS doc_num, dep_station, row_number() OVER history AS period_no, doc_state,
    from_batch, lead(from_batch) OVER history AS to_batch,
    valid_from, lead(valid_from) OVER history AS valid_to, batch_count
FROM periods
WINDOW history AS (PARTITION BY number, dep_station ORDER BY from_batch)
