SELECT field, text AS raw_value, if(sentinel, 'sentinel', 'unreadable') AS reason,
       count(*) AS n_rows, count(DISTINCT store) AS n_stores
FROM ${raw_values}
WHERE NOT kept AND core <> ''
GROUP BY ALL
