WITH raw_rows AS (SELECT * FROM sales_feed)
SELECT * FROM ${typed_rows}
