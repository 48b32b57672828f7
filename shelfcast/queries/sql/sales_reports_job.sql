SELECT 'rows_per_year' AS report, row_number() OVER (ORDER BY year) AS row_no,
       concat(year, ' | ', n_rows) AS row_text
FROM ${rows_per_year}
UNION ALL
SELECT 'units_by_store', row_number() OVER (ORDER BY total_units DESC, store),
       concat(store, ' | ', total_units)
FROM ${units_by_store}
UNION ALL
SELECT 'units_by_product', row_number() OVER (ORDER BY total_units DESC, category, product),
       concat(category, ' | ', product, ' | ', total_units)
FROM ${units_by_product}
UNION ALL
SELECT 'monthly_units', row_number() OVER (ORDER BY month_start),
       concat(month_start, ' | ', total_units)
FROM ${monthly_units}
UNION ALL
SELECT 'quality_report', 1,
       concat(n_rows, ' | ', null_price, ' | ', null_stock, ' | ', null_temperature, ' | ',
              null_promo, ' | ', null_category, ' | ', negative_units)
FROM ${quality_report}
UNION ALL
SELECT 'promo_effect', row_number() OVER (ORDER BY promo),
       concat(promo, ' | ', printf('%.2f', avg_units), ' | ', n_rows)
FROM ${promo_effect}
