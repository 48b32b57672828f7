WITH labels AS (
    SELECT product, category, count(*) AS n
    FROM ${typed_history}
    WHERE product IS NOT NULL
    GROUP BY ALL
)
SELECT product,
       first(category ORDER BY n DESC, category) FILTER (category IS NOT NULL) AS category,
       sum(n)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (labels.category IS NOT NULL), 0)::BIGINT AS n_labelled,
       coalesce(max(n) FILTER (labels.category IS NOT NULL), 0) AS n_agreeing,
       count(labels.category) AS n_categories,
       count(labels.category) = 1 AS consistent
FROM labels
GROUP BY product
