SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE rating IS NULL) AS n_null_rating,
       count(*) FILTER (WHERE isnan(rating)) AS n_nan_rating,
       count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)
                        AND NOT (rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)))
         AS n_out_of_range,
       count(*) FILTER (WHERE rated_at IS NULL) AS n_null_rated_at,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS n_exact_repeats,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM ratings))
         AS n_repeated_pairs,
       count(*) FILTER (WHERE rated_at IS NOT NULL
                        AND epoch(loaded_at) - epoch(rated_at) > 86400) AS n_late
FROM ratings
