SELECT rating,
       coalesce(isnan(rating), false) AS is_nan,
       coalesce(rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2), false) AS in_range,
       count(*) AS n_rows
FROM ratings
GROUP BY rating
