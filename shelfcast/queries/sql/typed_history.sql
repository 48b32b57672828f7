-- Every raw history row typed, with the row as it came in the struct "raw".
WITH raw_rows AS (SELECT *, h AS raw FROM history_raw h)
SELECT * FROM ${typed_rows}
