-- uses: waybill_rows
WITH versions AS (
    SELECT number, dep_station, issued_at, list_distinct(list(wagon_num)) AS listed
    FROM waybill_rows
    WHERE is_sound AND issued_at IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT *, lag(issued_at) OVER history AS previous_issued_at, lag(listed) OVER history AS earlier
    FROM versions
    WINDOW history AS (PARTITION BY number, dep_station ORDER BY issued_at)
)
SELECT number AS doc_num, dep_station, issued_at, previous_issued_at,
    len(list_intersect(listed, earlier)) AS kept, len(listed) - kept AS added,
    len(earlier) - kept AS removed
FROM pairs
WHERE previous_issued_at IS NOT NULL
