SELECT sale_date, store, product, avg(units) AS actual
FROM ${series_rows}
WHERE units IS NOT NULL
GROUP BY ALL
