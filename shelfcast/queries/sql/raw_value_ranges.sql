SELECT field,
       count(*) FILTER (core = '') AS n_missing,
       count(*) FILTER (sentinel) AS n_sentinel,
       count(number) FILTER (NOT sentinel) AS n_valid,
       count(*) FILTER (core <> '' AND number IS NULL) AS n_unreadable,
       min(number) FILTER (NOT sentinel) AS min_value,
       max(number) FILTER (NOT sentinel) AS max_value
FROM (SELECT unnest(['price', 'stock', 'units', 'temperature', 'revenue']) AS field)
LEFT JOIN ${raw_values} USING (field)
GROUP BY field
