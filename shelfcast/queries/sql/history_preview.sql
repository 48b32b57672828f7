SELECT * REPLACE (position::INTEGER AS position)
FROM ${sorted_sales_panel}
ORDER BY position
LIMIT 5
