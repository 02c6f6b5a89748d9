-- uses: waybill_rows
WITH texts AS (
    SELECT number, r.issued_at, nullif(rtrim(s.issued_at, ' '), '') AS issued_text
    FROM waybill_rows r JOIN staged_waybills s USING (line_id)
    WHERE number IS NOT NULL
)
SELECT number AS doc_num, count(*) AS row_count, count(DISTINCT issued_at) AS version_count,
    min(issued_at) AS first_issued, max(issued_at) AS last_issued, max(issued_text) AS text_max,
    first(issued_at ORDER BY issued_text DESC NULLS LAST) IS DISTINCT FROM max(issued_at)
        AS text_order_wrong
FROM texts
GROUP BY number
