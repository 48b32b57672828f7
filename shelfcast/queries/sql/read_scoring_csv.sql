SELECT file_name, line_no, malformed,
       fields[list_position(names, 'dataset_id')] AS dataset_id,
       fields[list_position(names, 'sale_date')] AS sale_date,
       fields[list_position(names, 'store')] AS store,
       fields[list_position(names, 'product')] AS product,
       fields[list_position(names, 'category')] AS category,
       fields[list_position(names, 'price')] AS price,
       fields[list_position(names, 'promo')] AS promo,
       fields[list_position(names, 'stock')] AS stock,
       fields[list_position(names, 'temperature')] AS temperature
FROM ${file_records}
WHERE kind = 'scoring'
