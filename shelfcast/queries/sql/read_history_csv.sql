SELECT file_name, line_no, malformed, fields[1] AS dataset_id, fields[2] AS sale_date,
       fields[3] AS store, fields[4] AS product, fields[5] AS category, fields[6] AS price,
       fields[7] AS promo, fields[8] AS stock, fields[9] AS units, fields[10] AS temperature,
       fields[11] AS revenue
FROM ${file_records}
WHERE kind = 'history'
