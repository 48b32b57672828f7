-- One row per training row and fillable input.
FROM (
    SELECT price, stock, temperature, ma_7, ma_28, promo::DOUBLE AS promo
    FROM ${model_rows}
    WHERE split = 'train'
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
