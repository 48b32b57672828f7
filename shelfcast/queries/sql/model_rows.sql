-- The labelled rows of all splits, before their gaps are filled.
SELECT CASE WHEN sale_date < '2026-01-01' THEN 'train'
            WHEN sale_date < '2026-07-01' THEN 'validation' ELSE 'test' END AS split, *,
       month(sale_date)::INTEGER AS month, (isodow(sale_date) - 1)::INTEGER AS weekday,
       (isodow(sale_date) > 5)::INTEGER AS is_weekend
FROM ${trended_sales}
WHERE year(sale_date) BETWEEN 2024 AND 2026 AND units IS NOT NULL
