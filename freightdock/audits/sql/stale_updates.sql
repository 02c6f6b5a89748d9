-- uses: waybill_rows, keyed_waybills
WITH reported AS (
    SELECT batch_id, number, dep_station, max(issued_at) AS issued_at
    FROM waybill_rows
    WHERE is_sound AND issued_at IS NOT NULL
    GROUP BY ALL
), kept AS (
    SELECT number, dep_station, max(issued_at) AS stored_issued_at, count(*) AS copies
    FROM keyed_waybills
    GROUP BY ALL
)
SELECT batch_id, number AS doc_num, dep_station, issued_at,
    greatest(stored_issued_at, max(issued_at) OVER earlier) AS known_issued_at,
    copies IS NOT NULL AS is_stored
FROM reported LEFT JOIN kept USING (number, dep_station)
WINDOW earlier AS (PARTITION BY number, dep_station ORDER BY batch_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY issued_at < known_issued_at
