WITH months AS (
    SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month,
           sum(units)::BIGINT AS total
    FROM daily_sales
    WHERE sale_date IS NOT NULL AND units IS NOT NULL
    GROUP BY ALL
)
SELECT year, count(*)::INTEGER AS n_months,
       first(month ORDER BY total DESC, month) AS peak_month, max(total) AS peak_units,
       first(month ORDER BY total, month) AS trough_month, min(total) AS trough_units
FROM months
GROUP BY year
