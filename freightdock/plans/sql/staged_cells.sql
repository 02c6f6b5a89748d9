-- One row per cell of the two staged tables, with its value under its target type.
WITH cells AS (
    SELECT 'staged_waybills' AS table_name, line_id, column_name, cell
    FROM staged_waybills
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (line_id, batch_id, staged_at))))
    UNION ALL
    SELECT 'staged_statements', line_id, column_name, cell
    FROM staged_statements
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (line_id, batch_id, staged_at))))
), targeted AS (
    SELECT *, trim(cell, ' ') AS bare, CASE
        WHEN column_name = 'doc_num' AND table_name = 'staged_waybills' THEN 'text'
        WHEN column_name IN ('doc_state', 'consignor', 'consignee', 'owner_name') THEN 'text'
        WHEN column_name IN ('doc_num', 'source_id', 'request_num') THEN 'bigint'
        WHEN regexp_matches(column_name, '(_tariff|_vat|_fee|^total)$') THEN 'double'
        WHEN suffix(column_name, '_account') THEN 'decimal'
        WHEN suffix(column_name, '_at') THEN 'time'
        WHEN column_name = 'resale' THEN 'flag'
        ELSE 'int' END AS target
    FROM cells
), typed AS (
    SELECT table_name, line_id, column_name, cell, coalesce(bare, '') = '' AS is_blank,
        CASE WHEN target = 'text' AND bare != '' THEN left(cell, 255) END AS as_text,
        CASE WHEN target = 'int' AND regexp_full_match(bare, '[+-]?[0-9]+')
            THEN try_cast(bare AS INTEGER) END AS as_int,
        CASE WHEN target = 'bigint' AND regexp_full_match(bare, '[+-]?[0-9]+')
            THEN try_cast(bare AS BIGINT) END AS as_bigint,
        CASE WHEN target = 'double' AND regexp_full_match(bare, '[+-]?[0-9]+([.,][0-9]+)?')
            AND isfinite(try_cast(replace(bare, ',', '.') AS DOUBLE))
            THEN try_cast(replace(bare, ',', '.') AS DOUBLE) END AS as_double,
        CASE WHEN target = 'decimal' AND regexp_full_match(bare, '[+-]?[0-9]+([.,][0-9]+)?')
            THEN try_cast(replace(bare, ',', '.') AS DECIMAL(18, 0)) END AS as_decimal,
        try_strptime(bare, ['%d.%m.%Y', '%d.%m.%Y %H:%M', '%d.%m.%Y %H:%M:%S',
            '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) AS any_time,
        CASE WHEN target = 'time' AND year(any_time) >= 1753 AND regexp_full_match(
            bare, '(\d\d?\.\d\d?\.\d{4}|\d{4}-\d\d-\d\d)( \d\d?:\d\d(:\d\d)?)?')
            THEN any_time END AS as_time,
        CASE WHEN target = 'flag' AND regexp_full_match(lower(bare), 'true|false|[+-]?[0-9]+')
            THEN regexp_matches(lower(bare), 'true|[1-9]') END AS as_flag
    FROM targeted
)
SELECT *, NOT is_blank AND as_text IS NULL AND as_int IS NULL AND as_bigint IS NULL
    AND as_double IS NULL AND as_decimal IS NULL AND as_time IS NULL AND as_flag IS NULL AS is_bad
FROM typed
