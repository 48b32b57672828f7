WITH files AS (
    SELECT file_name FROM ${file_headers}
    WHERE array_to_string(list_sort(names), ',')
        = 'category,dataset_id,price,product,promo,revenue,sale_date,stock,store,temperature,units'
), raw_rows AS (
    SELECT file_name, malformed,
           fields[list_position(names, 'dataset_id')] AS dataset_id,
           fields[list_position(names, 'sale_date')] AS sale_date,
           fields[list_position(names, 'store')] AS store,
           fields[list_position(names, 'product')] AS product,
           fields[list_position(names, 'category')] AS category,
           fields[list_position(names, 'price')] AS price,
           fields[list_position(names, 'promo')] AS promo,
           fields[list_position(names, 'stock')] AS stock,
           fields[list_position(names, 'units')] AS units,
           fields[list_position(names, 'temperature')] AS temperature,
           fields[list_position(names, 'revenue')] AS revenue
    FROM ${file_records} SEMI JOIN files USING (file_name)
), findings AS (
    SELECT file_name,
           CASE WHEN malformed THEN 'malformed'
                WHEN sale_date IS NULL OR store IS NULL OR product IS NULL THEN 'no_key'
                WHEN count(DISTINCT file_name) OVER (
                    PARTITION BY sale_date, store, product, dataset_id, price, promo, stock, units,
                                 temperature, revenue) > 1 THEN 'copied'
                WHEN count(DISTINCT file_name) OVER (PARTITION BY sale_date, store, product) > 1
                THEN 'conflicting'
                ELSE 'only_here' END AS finding
    FROM ${typed_rows}
)
SELECT file_name, count(finding) AS n_rows,
       count(*) FILTER (finding = 'malformed') AS n_malformed,
       count(*) FILTER (finding = 'no_key') AS n_no_key,
       count(*) FILTER (finding = 'copied') AS n_copied,
       count(*) FILTER (finding = 'conflicting') AS n_conflicting,
       count(*) FILTER (finding = 'only_here') AS n_only_here
FROM files LEFT JOIN findings USING (file_name)
GROUP BY file_name
