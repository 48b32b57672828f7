WITH merged AS (
    SELECT date_trunc('month', sale_date)::DATE AS month_start, sum(units)::BIGINT AS units_after,
           count(*) FILTER (outcome <> 'kept') AS n_winners
    FROM ${upsert_sales_feed}
    GROUP BY ALL
)
SELECT merged.month_start, total_units AS units_before, units_after, n_winners
FROM merged
LEFT JOIN ${monthly_units} report ON report.month_start IS NOT DISTINCT FROM merged.month_start
