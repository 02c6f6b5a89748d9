-- Stored waybills; `number` is doc_num as it compares.
SELECT *, nullif(rtrim(doc_num, ' '), '') AS number
FROM waybills
