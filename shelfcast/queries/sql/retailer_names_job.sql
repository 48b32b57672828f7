WITH daily_sales AS MATERIALIZED (SELECT * FROM ${clean_sales})
SELECT * FROM ${sales_reports_job}
UNION ALL VALUES
    ('rows_per_year', 0, 'ano | registros'),
    ('units_by_store', 0, 'loja | total_vendido'),
    ('units_by_product', 0, 'categoria | produto | total_vendido'),
    ('monthly_units', 0, 'mes | total_vendido'),
    ('quality_report', 0, 'total_linhas | preco_nulo | estoque_nulo | temperatura_nula | '
                          || 'promocao_nula | categoria_nula | quantidade_negativa'),
    ('promo_effect', 0, 'promocao | media_vendida | n_registros'),
    ('columns', 1, 'dataset_id | string'),
    ('columns', 2, 'data | date'),
    ('columns', 3, 'loja | string'),
    ('columns', 4, 'produto | string'),
    ('columns', 5, 'categoria | string'),
    ('columns', 6, 'preco | double'),
    ('columns', 7, 'promocao | int'),
    ('columns', 8, 'estoque | double'),
    ('columns', 9, 'quantidade_vendida | int'),
    ('columns', 10, 'temperatura_prevista | double'),
    ('columns', 11, 'receita_final | double')
