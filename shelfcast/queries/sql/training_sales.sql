SELECT * FROM ${finite_sales}
WHERE year(sale_date) IN (2024, 2025) AND units IS NOT NULL
