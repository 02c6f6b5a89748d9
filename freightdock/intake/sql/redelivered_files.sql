SELECT file_id, first_value(file_id) OVER twins AS first_file_id,
    row_number() OVER twins AS copy_no,
    (epoch_us(received_at) - epoch_us(first_value(received_at) OVER twins)) // 1000000
        AS delay_seconds
FROM report_files
WHERE octet_length(file_bytes) > 0
WINDOW twins AS (PARTITION BY src_table, file_bytes ORDER BY file_id)
QUALIFY copy_no > 1
