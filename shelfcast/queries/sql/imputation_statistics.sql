SELECT feature, count(value) AS n_present, count(*) - count(value) AS n_missing,
       if(feature = 'promo', first(value ORDER BY frequency DESC, value), median(value))
           AS fill_value
FROM (
    SELECT *, count(value) OVER (PARTITION BY feature, value) AS frequency FROM ${training_values}
)
GROUP BY feature
