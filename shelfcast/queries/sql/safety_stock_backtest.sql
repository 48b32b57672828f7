WITH days AS MATERIALIZED (
    SELECT sale_date, sqrt(greatest(forecast, 0) + 1) AS scale,
           (actual - greatest(forecast, 0)) / scale AS error
    FROM ${forecast_pairs}
), margins AS (
    SELECT unnest([0.8, 0.9, 0.95, 0.99])::DOUBLE AS service_level,
           unnest(quantile_cont(error, [0.8, 0.9, 0.95, 0.99])) AS margin
    FROM days
    WHERE sale_date BETWEEN '2026-01-01' AND '2026-06-30'
)
SELECT service_level, margin, count(error) AS n_days,
       avg((error <= margin)::INTEGER) AS covered_share,
       avg(if(error >= margin, 0, (margin - error) * scale)) AS avg_left_over,
       avg(if(error <= margin, 0, (error - margin) * scale)) AS avg_short
FROM margins LEFT JOIN days ON sale_date BETWEEN '2026-07-01' AND '2026-12-31'
GROUP BY service_level, margin
