-- uses: waybill_rows
WITH offers AS (
    SELECT *, (rtrim(doc_state, ' '), accepted_at, arrived_at, released_at, dest_tariff) AS variant,
        rank() OVER (PARTITION BY batch_id, number, dep_station ORDER BY issued_at DESC NULLS LAST)
            = 1 AS is_newest
    FROM waybill_rows
    WHERE is_sound
)
SELECT batch_id, number AS doc_num, dep_station, count(*) AS row_count,
    count(DISTINCT variant) AS variant_count, max(line_id) FILTER (is_newest) AS winner_line_id,
    count(DISTINCT variant) FILTER (is_newest) > 1 AS tie_broken
FROM offers
GROUP BY batch_id, number, dep_station
HAVING variant_count > 1
