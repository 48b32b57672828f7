WITH spellings AS (
    SELECT nullif(COLUMNS(*), '') FROM history_raw
), copies AS (
    SELECT *, count(*) AS n FROM spellings GROUP BY ALL HAVING count(*) > 1
), counts AS (
    SELECT (SELECT count(*) FROM history_raw) AS rows_in,
           count(*) AS n_groups,
           coalesce(sum(n), 0)::BIGINT AS n_rows_involved,
           coalesce(max(n), 0) AS largest_group,
           (SELECT count(*) FROM ${clean_sales}) AS rows_out
    FROM copies
)
SELECT *, rows_in - rows_out AS duplicates_removed, n_rows_involved - n_groups AS removed_verbatim,
       duplicates_removed - removed_verbatim AS removed_respelled
FROM counts
