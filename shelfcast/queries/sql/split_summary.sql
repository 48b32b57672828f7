SELECT CASE WHEN sale_date < '2026-01-01' THEN 'train'
            WHEN sale_date < '2026-07-01' THEN 'validation' ELSE 'test' END AS split,
       count(*) AS n_rows, count(units) AS n_labelled,
       min(sale_date) AS first_date, max(sale_date) AS last_date
FROM daily_sales
WHERE year(sale_date) BETWEEN 2024 AND 2026
GROUP BY ALL
