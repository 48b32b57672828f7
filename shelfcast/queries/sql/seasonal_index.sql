WITH dated AS (
    SELECT category, year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month, units,
           avg(units) OVER (PARTITION BY category, year(sale_date)) AS yearly_mean
    FROM daily_sales
    WHERE sale_date IS NOT NULL AND units IS NOT NULL
), months AS (
    SELECT category, year, month, count(*) AS n_rows, avg(units) AS avg_units,
           avg(units) / nullif(max(yearly_mean), 0) AS season_index
    FROM dated
    GROUP BY category, year, month
)
SELECT m.*, earlier.season_index AS previous_year_index
FROM months m
LEFT JOIN months earlier ON earlier.category IS NOT DISTINCT FROM m.category
                        AND earlier.year = m.year - 1 AND earlier.month = m.month
