-- uses: staged_cells
SELECT table_name, line_id, column_name, if(is_bad, 'bad_value', 'blank_key') AS reason,
    cell AS raw_value
FROM staged_cells
WHERE is_bad OR is_blank AND column_name IN ('doc_num', 'dep_station', 'wagon_num')
