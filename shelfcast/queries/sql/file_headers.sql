WITH headers AS (
    SELECT file_name, regexp_replace(line_text, '^' || chr(65279), '') AS header
    FROM landing_lines
    WHERE line_no = 1
)
SELECT *, string_split(header, ',') AS names,
       CASE WHEN header = 'dataset_id,sale_date,store,product,category,price,promo,stock,units,'
                          || 'temperature,revenue' THEN 'history'
            WHEN array_to_string(list_sort(names), ',') IN (
                'category,dataset_id,price,product,promo,sale_date,stock,store,temperature',
                'category,dataset_id,price,product,promo,revenue,sale_date,stock,store,temperature'
            ) THEN 'scoring' END AS kind
FROM headers
