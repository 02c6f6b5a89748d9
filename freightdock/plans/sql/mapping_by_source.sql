WITH selected AS (
    SELECT trim(src_table, ' ') AS choice, * FROM mapping_rules
    UNION
    SELECT '</>', * FROM mapping_rules
)
SELECT choice, rule_id, trim(src_field, ' ') AS src_field, trim(dst_table, ' ') AS dst_table,
    trim(dst_field, ' ') AS dst_field, count(*) OVER (PARTITION BY choice) AS rule_count
FROM selected
