-- The sales rows that belong to a series.
SELECT * FROM daily_sales
WHERE sale_date IS NOT NULL AND store IS NOT NULL AND product IS NOT NULL
